"""Each operator against a plain version, on small rows made up here, odd ones included."""

import functools
import hashlib
import os
import random
import weakref
from collections import Counter, defaultdict
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from roadmart.llm import (dart_minhash, decontaminate, edit_counts, embedding_links, grouped_suffixes, line_runs,
                          preferences, sentencepiece_agenda, substring_dedup, suffix_tree_lm, toxicity)

SYLLABLES = ["ka", "lo", "mi", "ré", "tun", "so", "Va", "ne"]


def made_up(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, null, empty and long ones."""
    base = [made_up(i, 60) for i in range(12)]
    near = base[0].split()
    near[30] = "altered"
    passage = made_up(99, 40)
    return [*base, base[1], base[1], " ".join(near), base[2] + "\n" + passage, passage + "\n" + base[3],
            None, "", "one two", "one two", made_up(7, 4000), "x\x00y  z", passage + "\n" + passage]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")


def test_benchmark_hits(spark, documents, texts):
    items = [(1, " ".join(texts[0].split()[5:30])), (2, "one two"), (3, None), (4, ""), (None, "x y")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 60):  # a single pass, and several
        found = {r.doc_id: r for r in decontaminate.benchmark_hits(documents, benchmark, block_bytes=block_bytes).collect()}
        assert (found[0].n_hit, found[0].items) == (25, ["1"])
        assert (found[14].n_hit, found[14].items) == (25, ["1"])
        assert (found[19].n_hit, found[19].n_words, found[19].items) == (2, 2, ["2"])
        assert found[17].n_words == found[18].n_words == 0
        assert found[5].n_hit == 0 and found[5].spans == []
    cut = {r.doc_id: r.text for r in decontaminate.benchmark_hits(documents, benchmark, remove=True).collect()}
    assert cut[19] == "" and cut[5] == texts[5] and len(cut[0].split()) == 35
    empty = decontaminate.benchmark_hits(documents, benchmark.where("false"))
    assert empty.where("n_hit > 0").count() == 0


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 4, 300), 0)
    index = decontaminate.FMIndex(text)
    rows = np.array([[1, 2, 0], [3, 3, 1], [2, 0, 0]])
    low, high = index.search(rows, np.array([2, 3, 1]))
    for row, n, a, b in zip(rows, (2, 3, 1), low, high, strict=True):
        wanted = [i for i in range(300) if text[i:i + n].tolist() == row[:n].tolist()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == wanted


def test_near_duplicates(documents, texts):
    found = {r.doc_id: r.component_id for r in dart_minhash.near_duplicates(documents).collect()}
    assert len(found) == len(texts)
    assert found[12] == found[13] == 1 and found[14] == 0 and found[20] == 19
    assert found[17] == 17 and found[18] == 18
    assert {found[i] for i in range(12)} == set(range(12))
    assert dart_minhash.near_duplicates(documents.where("false")).count() == 0


def test_near_duplicates_around_a_common_passage(spark):
    """Made-up texts that share most words, some a little over the similarity and some under it."""
    passage, texts = made_up(200, 100), []
    for i in range(60):
        own = made_up(300 + i // 3, 30).split()[:4 + i % 27]
        texts.append(" ".join([passage, *own, f"end{i}"]))
    shingles = []
    for text in texts:
        words = text.lower().split()
        shingles.append(Counter(tuple(words[at:at + 5]) for at in range(len(words) - 4)))
    group = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if (a & b).total() >= 0.8 * (a | b).total():
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in dart_minhash.near_duplicates(documents).collect()}
    assert [found[i] for i in range(len(texts))] == group and 1 < len(set(group)) < len(texts)


def test_line_runs(documents, spark):
    lines = spark.createDataFrame([(1, "a\nb\n\nc\nd"), (2, "c\nd\na\nb\nx"), (3, "b\nc"), (4, None), (5, ""), (6, "a\nb")],
                                  "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_runs.remove_repeated_lines(lines, least_chars=2).collect()}
    assert found == {1: ("a\nb\n\nc\nd", 5, 0), 2: ("x", 5, 4), 3: ("", 2, 2), 4: (None, 0, 0), 5: ("", 1, 0),
                     6: ("", 2, 2)}


def test_line_runs_by_their_characters(spark):
    """Made-up verse with blank lines, pairs of braces, and repeats within a text, against every possible run."""
    rng = random.Random(8)
    verse = "\n\n".join(made_up(i, 3) for i in range(500, 508))
    texts = [verse, "}\n}\nown", "}\n}\nother", "before\n" + verse.replace("\n\n", "\n") + "\nafter", "la\n" * 60]
    texts += ["\n".join(rng.choices(["a" * 9, "b" * 17, "c" * 30, "d" * 41, "e", ""], k=12)) for _ in range(40)]
    seen, want = {}, []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        full, gone = [at for at, line in enumerate(lines) if line], set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(lines[at] for at in full[a:b + 1])
                if sum(map(len, run)) >= 40:
                    first, last = seen.setdefault(run, (i, full[b]))
                    gone |= {at for at in full[a:b + 1] if first < i or at > last}
        want.append("\n".join(line for at, line in enumerate(lines) if at not in gone))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_lines(table).collect()}
    assert want[2] == texts[2] and want[3] == "before\nafter"
    assert [found[i] for i in range(len(texts))] == want


def test_repeated_strings_go(documents, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        hit = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                hit[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        want[i] = (sum(hit), sum(b > a for a, b in zip(b"\0" + hit, hit)),
                   hashlib.sha256(bytes(c for c, h in zip(raw, hit, strict=True) if not h)).hexdigest())
    found = {r.doc_id: (r.n_removed, len(r.spans), r.sha256) for r in substring_dedup.remove_repeats(documents).collect()}
    assert found == want and sum(n for n, _, _ in want.values()) > 500


def test_a_row_given_twice_does_not_repeat_itself(spark):
    shared, ends = made_up(3, 60), [made_up(i, 40) for i in (4, 5)]
    rows = [(1, shared + " " + ends[0]), (1, shared + " " + ends[0]), (2, "so " + shared + " " + ends[1])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.n_removed) for r in substring_dedup.remove_repeats(table).collect())
    assert found == [(1, 0), (1, 0), (2, len((shared + " ").encode()) + common(*ends))]


def common(a: str, b: str) -> int:
    return len(os.path.commonprefix([a.encode(), b.encode()]))


def test_suffix_array_of_grouped_suffixes():
    rng = random.Random(5)
    for _ in range(800):
        text = bytes(rng.choices(b"abc", k=rng.randint(0, 40))) * rng.choice((1, 3))
        assert grouped_suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i, t=text: t[i:])


def test_language_scores(documents, texts, spark):
    rows = spark.createDataFrame([(i, t, i % 5 != 0) for i, t in enumerate(texts)], "doc_id long, text string, training boolean")
    found = {r.doc_id: r for r in suffix_tree_lm.score(rows, block_bytes=2000).collect()}
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*(t or "").translate(low).split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in counts for w in words))
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
        assert found[i].score == pytest.approx(sum(plain_suffix_tree(tokens, lambda i: i % 5 != 0, i)), rel=1e-5)


@functools.cache
def plain_counts(spelt: tuple[str, ...]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for text in spelt:
        for at in range(6, len(text)):
            for depth in range(7):
                counts[text[at - depth:at]][text[at]] += 1
    return counts


def test_distinct_values_are_merged_as_they_come():
    held = []

    def arrays():
        for i in range(64):
            values = np.arange(i % 2, 1000, 2)
            held.append(weakref.ref(values))
            yield values
            del values
            assert sum(r() is not None for r in held) <= 4

    assert list(suffix_tree_lm.distinct(arrays(), np.int64)) == list(range(1000))


def test_letter_sequences_are_passed_on_in_small_batches(monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "AT_ONCE", 100, raising=False)
    # Half a thousand made-up texts, every third of them not learnt from.
    texts = [made_up(i, 20) for i in range(500)]
    rows = pa.RecordBatch.from_pydict({"text": texts, "training": [i % 3 > 0 for i in range(500)]})
    batches = list(suffix_tree_lm._count_task(iter([rows])))
    assert max(b.num_rows for b in batches) <= 200
    found = dict(zip(*(np.concatenate([b.column(c).to_numpy() for b in batches]).tolist() for c in ("sequence", "n"))))
    assert len(found) == sum(b.num_rows for b in batches)
    assert sum(found.values()) == sum(len(t.encode()) + 2 for i, t in enumerate(texts) if i % 3)


def plain_suffix_tree(tokens, training, which):
    """Log10 probabilities of a text's letters, from counts of all contexts in dictionaries."""
    spelt = {i: ("\0" * 6 + "".join(w + " " for w in t[:-1]).replace("\x00", "A").encode().decode("latin-1") + "\n") for i, t in tokens.items()}
    counts = plain_counts(tuple(t for i, t in spelt.items() if training(i)))

    @functools.cache
    def chances(context: str) -> list[float]:
        shorter, own = chances(context[1:]) if context else [1 / 256] * 256, counts.get(context, {})
        total = sum(own.values())
        gain = sum(n * np.log(n / total / shorter[ord(c)]) for c, n in own.items())
        if context and (total < 2 or gain < 10 or context[0] == "\0"):
            return shorter
        row = [(own.get(chr(c), 0) + 4 * len(own) * shorter[c]) / (total + 4 * len(own)) for c in range(256)]
        assert sum(row) == pytest.approx(1)
        return row

    text = spelt[which]
    return [np.log10(chances(text[at - 6:at])[ord(text[at])]) for at in range(6, len(text))]


def test_language_scores_keep_rare_words_of_a_large_corpus(spark):
    # Made-up: ten copies of a word among three million other letters.
    rows = [(i, "zqxjwv", i > 0) for i in range(11)] + [(100 + i, made_up(i, 1000) * 60, True) for i in range(10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    assert suffix_tree_lm.score(table).where("doc_id = 0").first().score > -12


def test_toxicity_learns_made_up_insults(spark):
    rows = [(i, made_up(i, 40) + (" zork" if i % 4 == 0 else "")) for i in range(400)] + [(400, None), (401, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, label int")
    scored = {r.doc_id: r.score for r in toxicity.score(documents, toxicity.fit(documents, labels)).collect()}
    assert all((scored[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400))
    assert scored[400] == scored[401] < 0.5
    assert toxicity.score(documents, toxicity.fit(documents, labels.where("false"))).where("score > 0.5").count() == 0


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base[:10] + rng.normal(size=(10, 16)) * 0.12, base[:3]])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None), (104, [None] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (np.arange(43)[:, None] % 2 == np.arange(43) % 2) & ~np.eye(43, dtype=bool)
    for tile in (2048, 5):
        found = {r.vec_id: r for r in embedding_links.near_duplicates(table, tile=tile).collect()}
        assert [found[i].n_links for i in range(43)] == links.sum(1).tolist() and links.sum() > 6
        assert all(found[i].n_links == 0 and found[i].kept for i in range(100, 105))
        assert all(found[i].component_id == found[j].component_id for i, j in zip(*np.nonzero(links), strict=True))


def test_pieces_equal_the_library(documents, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as file:
        vocab = sentencepiece_agenda.vocabulary(file.read())
    rng = random.Random(4)
    odd = ["".join(rng.choices("ab the é中😀▁ \n0", k=rng.randint(0, 50))) for _ in range(2000)] + ["a" * 900]
    ids, counts = sentencepiece_agenda.encode(odd, vocab)
    ends = np.cumsum(counts)
    assert [ids[e - n:e].tolist() for e, n in zip(ends, counts, strict=True)] == vocab.library.encode(odd)
    coded = sentencepiece_agenda.encode_texts(documents, model).collect()
    assert all(r.agrees and r.decoded == (r.text or "") for r in coded)


def test_pieces_that_differ_from_the_library_are_an_error(monkeypatch):
    library = SimpleNamespace(encode=lambda texts, num_threads: [[1]] * len(texts), decode=lambda ids, num_threads: ["x"] * len(ids))
    monkeypatch.setattr(sentencepiece_agenda, "vocabulary", lambda model: SimpleNamespace(library=library))
    batch = pa.RecordBatch.from_pydict({"text": ["a", "b"]})
    task = sentencepiece_agenda._encode_task(b"", "text", [])
    for ids, fails in (([1, 1], False), ([1, 2], True)):
        monkeypatch.setattr(sentencepiece_agenda, "encode", lambda texts, vocab, ids=ids: (np.array(ids), np.array([1, 1])))
        with pytest.raises(ValueError, match="1 of 2") if fails else nullcontext():
            assert next(task([batch])).column("ids").to_pylist() == [[1], [1]]


def test_edits_count_as_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        tokens = edit_counts.counter(file.read())
    rng, parts = random.Random(6), ["a", "the", " ", "  ", "\n", "'", "re", "'s", "1", "é", "!", "word "]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 150)))
        tree = edit_counts.SegmentTree.of(text, tokens)
        for _ in range(3):
            start = rng.randint(0, len(text))
            text, _ = tree.edit(text, start, min(len(text), start + rng.randint(0, 9)), rng.choice(parts), tokens)
            assert tree.total == len(tokens.encoding.encode_ordinary(text))


def test_preferences(spark):
    # Made-up conversations.
    rows = [(1, [("user", "hi"), ("assistant", "a")], [("user", "hi"), ("assistant", "b"), ("user", "c")]),
            (2, None, [("user", None)]), (3, [("user", "x")], [("user", "x")])]
    turn = "array<struct<role:string,text:string>>"
    found = {r.id: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, f"id int, chosen {turn}, rejected {turn}")).collect()}
    assert (found[1].n_shared, found[1].prompt) == (1, "<|user|>\nhi\n")
    assert found[1].chosen_completion == [("<|assistant|>\na\n", True)]
    assert [s.train for s in found[1].rejected_completion] == [True, False]
    assert (found[2].n_shared, len(found[2].rejected_completion)) == (0, 1)
    assert (found[3].n_shared, found[3].chosen_completion) == (1, [])
