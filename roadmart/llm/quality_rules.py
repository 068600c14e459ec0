"""Quality rules whose cutoffs keep good texts: chosen on labelled texts with exact bounds.

Each rule measures one kind of rubbish and has a ladder of cutoffs from lenient to strict.
On the labelled good texts of a stratum (a language), a step of the ladder is safe when an
exact binomial test shows that it rejects too few of them.  The steps of a ladder are tested
in order up to the first failure, which needs no correction; the error allowed is divided
among all ladders of all strata (Bonferroni).  Everything runs in Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.session import shared_dir

#: Share of a stratum's good texts that all rules together may reject, and the chance of exceeding it.
FALSE_REJECTIONS, ERROR = 0.05, 0.05
#: Rule: its measure, and cutoffs from lenient to strict.  A text fails beyond the cutoff.
LADDERS = {
    "symbol_share": (0.3, 0.2, 0.1, 0.05, 0.03, 0.02, 0.01),
    "capital_share": (0.8, 0.6, 0.4, 0.3, 0.2, 0.15, 0.1),
    "exclamation_share": (1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05),
    "copied_line_share": (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeated_word_share": (0.19, 0.16, 0.13, 0.1, 0.07, 0.05, 0.03),
    "word_length": (30.0, 20.0, 16.0, 14.0, 12.0, 11.0, 10.0),
}
BLANK = r"[\x20\x09-\x0D]+"
WINDOW, LEAST_WORDS, MOST_REPEATED_PERCENT = 5, 10, 20


def _let(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that occur twice or more in the text.

    Windows are told apart by a 64-bit hash.  Most texts repeat none, which a set of the
    hashes shows; for the others they are sorted, so that equal ones are neighbours.
    """
    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        return F.when(last > 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])))

    def repeats(found: Column) -> Column:
        dealt = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), _let(_let(dealt, twice), covered))

    def twice(dealt: Column) -> Column:
        return F.sort_array(F.filter(F.transform(dealt, lambda w, i: F.when(
            (F.get(dealt, i - 1)["window"] == w["window"]) | (F.get(dealt, i + 1)["window"] == w["window"]), w["at"])),
            lambda at: at.isNotNull()))

    def covered(at: Column) -> Column:
        alone = F.lit(WINDOW)
        return F.aggregate(F.transform(at, lambda a, i: F.least(F.coalesce(F.get(at, i + 1) - a, alone), alone)),
                           F.lit(0), lambda total, n: total + n)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.coalesce(_let(_let(hashes, windows), repeats), F.lit(0))


def _count(text: Column, letters: str) -> Column:
    """How many characters of the class ``letters`` the text has."""
    return F.length(F.regexp_replace(text, f"[^{letters}]+", ""))


def measure(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per document doc_id, stratum, word and line counts, and the measure of each rule."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, BLANK), "")

    def counts(w: Column) -> Column:
        return F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
                        F.length(F.array_join(w, "")).alias("word_chars"))

    def copied(found: Column) -> Column:
        return F.struct(F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"))

    counted = documents.select(
        "doc_id", F.col(stratum).alias("stratum"), _let(words, counts).alias("w"), _let(lines, copied).alias("l"),
        _count(text, "#*$%&|<>").alias("n_symbols"), _count(text, "A-Z").alias("capitals"),
        _count(text, "!").alias("exclamations"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    longs = {n: F.col(c).cast("long") for n, c in {
        "n_words": "w.n_words", "word_chars": "w.word_chars", "n_symbols": "n_symbols", "n_dup_lines": "l.n_dup_lines",
        "n_repeat_words": "w.n_repeat_words"}.items()}
    return counted.select(
        "doc_id", "stratum", *[c.alias(n) for n, c in longs.items()],
        share("n_symbols", "w.word_chars").alias("symbol_share"), share("capitals", "w.word_chars").alias("capital_share"),
        share("exclamations", "w.n_words").alias("exclamation_share"),
        share("l.n_dup_lines", "l.n_lines").alias("copied_line_share"),
        share("w.n_repeat_words", "w.n_words").alias("repeated_word_share"),
        share("w.word_chars", "w.n_words").alias("word_length"))


def chance_of_fewer(rejected: Column, texts: Column, share: float) -> Column:
    """The chance that at most ``rejected`` of ``texts`` are rejected if each is with chance ``share``.

    The terms of the binomial distribution are summed as logarithms, so that large counts don't vanish.
    """
    odds = math.log(share) - math.log1p(-share)
    none = texts * math.log1p(-share)

    def add(total: Column, i: Column) -> Column:
        term = total["term"] + F.log((texts - i + 1) / i) + odds
        high, low = F.greatest(total["sum"], term), F.least(total["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), F.greatest(rejected, F.lit(1)))).otherwise(F.array().cast("array<long>"))
    return F.exp(F.aggregate(steps, F.struct(none.alias("term"), none.alias("sum")), add)["sum"])


def cutoffs(measured: DataFrame, labels: DataFrame, ladders: dict = LADDERS,
            false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """Per stratum the strictest safe cutoff of each rule, null where none is safe.

    ``labels`` has doc_id and good (boolean); a text labelled both ways isn't good.
    """
    good = labels.groupBy("doc_id").agg(F.min("good").alias("good")).where("good").select("doc_id")
    shared_dir(measured.sparkSession)
    known = measured.join(good, "doc_id", "left_semi").groupBy("stratum").agg(
        F.count("*").alias("texts"),
        *[F.array(*[F.count_if(F.col(rule) > step) for step in ladder]).alias(rule)
          for rule, ladder in ladders.items()]).checkpoint()
    strata = known.count()
    allowed = false_rejections / len(ladders)

    def strictest(rule: str, ladder: tuple) -> Column:
        def safe(rejected: Column) -> Column:
            # Beyond the allowed share no test can succeed, so no long sum is needed.
            return F.when(rejected <= F.col("texts") * allowed, chance_of_fewer(rejected, F.col("texts"), allowed)
                          <= error / len(ladders) / max(strata, 1)).otherwise(False)
        failure = F.array_position(F.transform(rule, safe), False).cast("int")
        return F.get(F.array(*map(F.lit, ladder)), F.when(failure == 0, len(ladder) - 1).otherwise(failure - 2))

    return known.select("stratum", *[strictest(rule, ladder).alias(rule) for rule, ladder in ladders.items()])


def judge(documents: DataFrame, labels: DataFrame, stratum: str = "lang", ladders: dict = LADDERS,
          false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """Judge every document (doc_id, text and the column ``stratum``) by length, repetition and the rules.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under ten words, or over a fifth of them in repeated windows), failed_rules and kept.
    With probability 1 - ``error`` the rules reject at most the share ``false_rejections`` of
    the good texts in every stratum; a stratum with few labelled texts loses none by them.

    Null texts count as empty and fail.  A null stratum is one of its own.  Repeated documents
    are judged each; other columns are ignored.  A text's words stand in one row, about 100
    bytes a word.
    """
    shared_dir(documents.sparkSession)
    measured = measure(documents, stratum).checkpoint()
    limits = cutoffs(measured, labels, ladders, false_rejections, error)
    limits = limits.select(F.col("stratum").alias("of"), F.struct(*ladders).alias("limits"))
    judged = measured.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left")
    failed = F.filter(F.array(*[F.when(F.col(rule) > F.col("limits")[rule], rule) for rule in ladders]),
                      lambda rule: rule.isNotNull())
    base_failed = ((F.col("n_words") < LEAST_WORDS)
                   | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), failed.alias("failed_rules"),
                         (~base_failed & (F.size(failed) == 0)).alias("kept"))
