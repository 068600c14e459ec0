"""The hourly traffic mart kept current while raw rows arrive as a stream.

The streaming state is a histogram: one count per (hour, weekend flag,
volume).  Volumes are whole numbers in 0..10000, so the state holds at most
24 x 2 x 10001 keys however many rows arrive, and the exact median, mean
and heavy share are all functions of it.  Counts add up in any order, so
the mart does not depend on arrival order, grouping or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions import iso_day_of_week, is_weekend_day, ratio_half_away
from roadmart.schemas import HEAVY_VOLUME
from roadmart.sources.warehouse import Warehouse


def volume_histogram(raw_stream: DataFrame) -> DataFrame:
    """Streaming counts per hour, weekend flag and volume."""
    ts = F.col("observed_at")
    keyed = raw_stream.select(
        F.hour(ts).alias("hour_of_day"),
        is_weekend_day(iso_day_of_week(ts)).alias("is_weekend"),
        F.col("traffic_volume"),
    )
    return keyed.groupBy("hour_of_day", "is_weekend", "traffic_volume").agg(
        F.count(F.lit(1)).alias("n"))


def mart_from_histogram(hist: DataFrame) -> DataFrame:
    """The hourly mart from volume counts: exact weighted median, mean and
    heavy share, rounded half away from zero to 1 decimal."""
    agg = hist.groupBy("hour_of_day", "is_weekend").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("traffic_volume").cast("long") * F.col("n")).alias("volume_sum"),
        F.sum(F.when(F.col("traffic_volume") >= HEAVY_VOLUME, F.col("n")).otherwise(0)).alias("heavy_n"),
        F.percentile(F.col("traffic_volume"), F.lit(0.5), F.col("n")).alias("median_volume"),
    )
    return agg.select(
        "hour_of_day", "is_weekend", F.col("n").cast("long").alias("observation_count"),
        ratio_half_away("volume_sum", "n", 1).alias("avg_traffic_volume"),
        F.col("median_volume").cast("decimal(18,1)").alias("median_traffic_volume"),
        ratio_half_away("heavy_n", "n", 1, scale=100).alias("heavy_traffic_rate_percent"),
    )


def maintain_hourly_mart(wh: Warehouse, raw_stream: DataFrame, checkpoint: str) -> None:
    """Run the stream until its input is drained, rewriting the stored mart
    after every micro-batch from the complete histogram."""
    def publish(hist: DataFrame, epoch_id: int) -> None:
        wh.replace_model(mart_from_histogram(hist), "hourly_patterns_stream")

    query = (volume_histogram(raw_stream).writeStream.outputMode("complete")
             .foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
