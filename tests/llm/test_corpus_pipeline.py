"""The pipeline's stages on small tables.  All texts are made up for the test."""

import random

import pytest

import corpus_pipeline

WORDS = ["road", "lane", "signal", "fog", "night", "bridge", "ramp", "toll", "queue", "merge", "speed", "limit", "storm"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.sample(WORDS, 2)) for _ in range(n))


def test_copies_that_keep_only_blank_lines_go(spark):
    text = "\n\n".join(letter * 50 for letter in "abcd")
    docs = spark.createDataFrame([(1, text), (2, text), (3, "\n\n"), (4, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 4]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with toxic ones, repeated passages and near copies, with columns named like the operators' own."""
    at = str(tmp_path_factory.mktemp("tables"))
    insult = "you vile rotten blockhead "
    docs = [(i, prose(i, 60) + (" " + insult * 3 if i % 5 == 0 else "")) for i in range(200)]
    near = prose(1, 60).split()
    near[30] = "altered"
    docs += [(300, " ".join(near)), (301, prose(301, 40) + "\n" + prose(7, 60)), (302, None), (303, ""),
             (304, prose(304, 40) + " " + prose(999, 20))]
    spark.createDataFrame([(i, t, "en", i * 1.5, "mine", i) for i, t in docs],
                          "doc_id long, text string, lang string, score double, n_removed string, spans long").write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{at}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 20))], "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


def test_stages_keep_clean_documents_and_their_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == list(before[1].asDict()), name
        texts[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all((r.score, r.n_removed, r.spans) == (r.doc_id * 1.5, "mine", r.doc_id) for r in docs.collect()), name
    kept = texts["toxicity"]
    assert not [i for i in kept if i < 200 and i % 5 == 0] and len([i for i in kept if i < 200]) == 160
    assert texts["line dedup"][301] == prose(301, 40)
    assert 300 not in texts["near-duplicates"] and {1, 302, 303} <= set(texts["near-duplicates"])
    assert texts["benchmark decontamination"][304].strip() == prose(304, 40)
    assert texts["benchmark decontamination"][2] == before[2].text
