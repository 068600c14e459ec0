"""Keyed merges expressed as joins: upsert, insert-if-missing, delete-insert,
and the high-water mark.

Parquet has no MERGE, so each merge returns the rows that the update can
touch as they are afterwards; the storage layer limits the target to the
months the update touches before calling these.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions import ntz_literal, utc_literal
from roadmart.schemas import MARKS_COLUMNS


def upsert(target: DataFrame, updates: DataFrame, keys=("observation_id",),
           keep=("source_row_number",)) -> DataFrame:
    """Insert new keys and overwrite matched ones with the update's values,
    except that a matched key keeps the target's ``keep`` columns.

    ``updates`` must be unique by ``keys`` (the load gate guarantees it).
    Applying the same updates twice gives the same table.
    """
    keys = list(keys)
    old, new = F.col("_old"), F.col("_new")
    both = (target.select(*keys, F.struct(*target.columns).alias("_old"))
            .join(updates.select(*keys, F.struct(*target.columns).alias("_new")), keys, "full_outer"))
    return both.select(*[
        (F.coalesce(old[c], new[c]) if c in keep else F.when(new.isNull(), old[c]).otherwise(new[c])).alias(c)
        for c in target.columns])


def insert_missing(target: DataFrame, rows: DataFrame, keys=("batch_id",),
                   order_col: str | None = None) -> DataFrame:
    """Append rows whose key is absent from the target; the first write wins.

    Among new rows sharing a key, the one with the smallest ``order_col``
    wins (list order); without it the rows must already be unique by key.
    """
    keys = list(keys)
    if order_col is not None:
        first = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
        rows = (rows.withColumn("_pick", F.row_number().over(first))
                .where(F.col("_pick") == 1).drop("_pick", order_col))
    fresh = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def delete_insert(target: DataFrame, delta: DataFrame, keys=("observation_id",)) -> DataFrame:
    """Drop every target row whose key is in the delta, then append the delta
    as it is (delta rows are not deduplicated among themselves)."""
    keys = list(keys)
    kept = target.join(delta.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def current_mark(marks: DataFrame, pipeline: str) -> DataFrame:
    """One row: the pipeline's last loaded event time, null when it never
    loaded.  The name matches exactly."""
    return (marks.where(F.col("pipeline_name") == F.lit(pipeline))
            .agg(F.max("last_event_at").alias("last_event_at"))
            .select(F.lit(pipeline).alias("pipeline_name"), "last_event_at"))


def advance_mark(marks: DataFrame, pipeline: str, batch_max: datetime | None,
                 batch_id: str, updated_at: datetime) -> DataFrame:
    """The marks table with the pipeline's row replaced or added: its event
    time becomes the greater of old and new (nulls ignored), so it never moves
    back; batch id and update time always change."""
    others = marks.where(~(F.col("pipeline_name") == F.lit(pipeline)))
    new_max = ntz_literal(batch_max) if batch_max is not None else F.lit(None).cast("timestamp_ntz")
    mine = (marks.where(F.col("pipeline_name") == F.lit(pipeline))
            .agg(F.max("last_event_at").alias("old"))
            .select(F.lit(pipeline).alias("pipeline_name"),
                    F.greatest(F.col("old"), new_max).alias("last_event_at"),
                    F.lit(batch_id).alias("last_batch_id"),
                    utc_literal(updated_at).alias("updated_at")))
    return others.select(*MARKS_COLUMNS).unionByName(mine)
