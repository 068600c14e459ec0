"""Quality rules against plain counts and exact binomial sums.  All texts are made up for the test."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from roadmart.llm import quality_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def prose(rng, n):
    return " ".join(rng.choice(["über", "road", "a", "lane", "signal", "fog", "x1", "and"]) + rng.choice(["", "", ".", "\n"])
                    for _ in range(n))


def test_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\r\n", "one", "a b c d e a b c d e f", "a " * 12, "x\n\nx\n \nx\r\nx", "né# $5 | *\x0b<b>", "\x00 a b",
             *[prose(rng, rng.randint(1, 300)) for _ in range(60)]]
    documents = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)],
                                      "doc_id long, text string, lang string, kept string")
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    found = {r.doc_id: r for r in quality_rules.judge(documents, labels).collect()}
    for i, text in enumerate(texts):
        r, wanted = found[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted, text
        assert r.base_failed == (wanted[0] < 10 or 100 * wanted[4] > 20 * wanted[0]) == (not r.kept)
    assert quality_rules.judge(documents.where("false"), labels).count() == 0


def test_chance_of_fewer_is_the_binomial_sum(spark):
    cases = [(0, 50), (3, 400), (7, 400), (40, 5000), (60000, 8000000)]
    rows = spark.createDataFrame(cases, "k long, n long")
    found = [r[0] for r in rows.select(quality_rules.chance_of_fewer(F.col("k"), F.col("n"), 0.01)).collect()]
    for (k, n), chance in zip(cases, found, strict=True):
        wanted = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                              + i * math.log(0.01) + (n - i) * math.log(0.99)) for i in range(k + 1))
        assert math.isclose(chance, wanted, rel_tol=1e-6, abs_tol=1e-300), (k, n)


def test_cutoffs_are_the_strictest_safe_ones(spark):
    """One stratum has enough labelled texts to judge by, the other too few."""
    measured = (spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2940, "en").alias("stratum"),
                                         (F.col("id") % 1000 / 1000).alias("noise")))
    labels = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(True).alias("good"))
    ladders = {"noise": (2.0, 0.999, 0.98, 0.96, 0.9)}
    found = {r.stratum: r.noise for r in quality_rules.cutoffs(measured, labels, ladders).collect()}
    # Beyond 0.96 lie 39 of a thousand texts, beyond 0.9 99; 50 may.  Sixty texts can't show that any step is safe.
    assert found == {"en": 0.96, None: None}
    disputed = labels.union(labels.select("doc_id", F.lit(False)))
    assert quality_rules.cutoffs(measured, disputed, ladders).count() == 0


def test_rubbish_goes_and_prose_stays(spark):
    rng = random.Random(8)
    words = ["road", "lane", "signal", "fog", "night", "bridge", "ramp", "toll", "queue", "merge", "speed", "limit"]
    def clean(n):
        return " ".join("".join(rng.sample(words, 2)) for _ in range(n))
    texts = [clean(40) for _ in range(1000)] + ["### " .join(clean(40).split()) for _ in range(30)]
    documents = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i < 1000) for i in range(0, 1030)], "doc_id long, good boolean")
    judged = quality_rules.judge(documents, labels)
    assert judged.where("doc_id < 1000 AND kept").count() >= 950
    assert judged.where("doc_id >= 1000 AND kept").count() == 0
