"""Removal of repeated runs of lines, by names for the shortest runs that are long enough.

Blank lines don't count: a run is a sequence of lines with any number of them between.
A run is long enough by its characters, however many lines hold them.  From every line
the shortest such run forward gets a name from its lines, and so does the one back.
The first place of a name stays, and the lines of all later ones go.  Every longer run
that repeats is the union of such runs, so its lines go as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A repeated run of lines is removed if it has this many characters.
LEAST_CHARS = 40


def _repeated_names(places: DataFrame, *first: Column) -> DataFrame:
    """The names that occur more than once, with the given aggregates."""
    return places.groupBy("name").agg(F.count("*").alias("n"), *first).where("n > 1").drop("n")


def repeated_lines(documents: DataFrame, key: str = "doc_id", text_column: str = "text",
                   least_chars: int = LEAST_CHARS) -> DataFrame:
    """(id, line) of every line to remove: it lies in a run that also starts earlier.

    Earlier means a smaller key, or the same text further up.  Where the two overlap, the
    earlier one stays whole.
    """
    numbered = F.transform(F.split(text_column, "\n", -1), lambda c, i: F.struct(i.alias("line"), c.alias("content")))
    lines = (documents.select(F.col(key).alias("id"), F.posexplode(F.filter(numbered, lambda x: x["content"].rlike(r"\S"))))
             .select("id", F.col("pos").alias("at"), "col.line", F.length("col.content").alias("chars"),
                     F.xxhash64("col.content").alias("name")))
    # Only neighbours that both occur again can be in one run.
    own = Window.partitionBy("id", "stretch")
    places = (lines.join(_repeated_names(lines), "name")
              .withColumn("stretch", F.col("at") - F.row_number().over(Window.partitionBy("id").orderBy("at")))
              .withColumn("end", F.sum("chars").over(own.orderBy("at")))
              .withColumn("start", F.col("end") - F.col("chars")))
    forward = own.orderBy("start").rangeBetween(0, least_chars - 1)
    back = own.orderBy("end").rangeBetween(1 - least_chars, 0)
    found = [F.struct(F.collect_list("line").over(w).alias("lines"), F.collect_list("name").over(w).alias("names"),
                      (F.sum("chars").over(w) - spare).alias("size"))
             for w, spare in ((forward, F.lit(0)), (back, F.col("chars")))]  # back: only what forward misses
    runs = (places.select("id", found[0].alias("forward"), found[1].alias("back"))
            .select("id", F.explode(F.array("forward", "back")).alias("run")))
    runs = (runs.where(F.col("run.size") >= least_chars)
            .select("id", "run.lines", F.xxhash64("run.names").alias("name")))
    place = F.struct("id", F.element_at("lines", 1).alias("line"), F.element_at("lines", -1).alias("last"))
    later = (runs.join(_repeated_names(runs, F.min(place).alias("first")), "name").where(place > F.col("first"))
             .select("id", "first", F.explode("lines").alias("line")))
    return later.where((F.col("id") != F.col("first.id")) | (F.col("line") > F.col("first.last"))).select("id", "line").distinct()


def remove_repeated_lines(documents: DataFrame, key: str = "doc_id", text_column: str = "text",
                          least_chars: int = LEAST_CHARS) -> DataFrame:
    """Return the documents without repeated runs of lines, with n_lines and n_removed.

    A run is one line or more with ``least_chars`` characters in all.  Its first
    occurrence stays.  Blank lines, also those of tabs, neither end a run nor count, and are kept.  Null texts stay
    null with no lines; a text whose lines all go is left empty.  Input columns named
    n_lines or n_removed are replaced.
    """
    gone = (repeated_lines(documents, key, text_column, least_chars)
            .groupBy("id").agg(F.collect_set("line").alias("lines"))
            .select(F.struct(F.col("id"), F.col("lines")).alias("gone")))
    names = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    # The documents' columns are kept in one, so that no name of theirs can clash.
    row = F.struct(*names)
    lines, gone_lines = F.split(F.col("row")[text_column], "\n", -1), F.col("gone.lines")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(gone_lines, i)), "\n")
    text = F.when(gone_lines.isNull(), F.col("row")[text_column]).otherwise(kept)
    return (documents.select(row.alias("row")).join(gone, F.col("row")[key] == F.col("gone.id"), "left")
            .select(*[(text if c == text_column else F.col("row")[c]).alias(c) for c in names],
                    F.when(F.col("row")[text_column].isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                    F.when(gone_lines.isNull(), 0).otherwise(F.size(gone_lines)).cast("long").alias("n_removed")))
