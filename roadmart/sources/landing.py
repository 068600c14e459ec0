"""The landed readings table and the loader's view of it (the load source)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A landed row's identity: rows equal in these columns are copies.
ROW_KEYS = ("file_name", "landed_at", "line_number")


def latest_landings(readings: DataFrame) -> DataFrame:
    """Rows of each file's latest landing, copies once.

    A file landed again supersedes its earlier landings.  The landed rows themselves are never
    shuffled: they meet two broadcast tables, those earlier landings and the places of surplus
    copies.  The places are bitmaps, so they take one bit per landed row at most, however many
    copies there are; as arrays of bytes, a row's bit is read without copying its bitmap.  Copies are sought by a 64-bit hash of the
    key columns, so one number per row is shuffled; the few rows whose hash occurs again are
    compared by the columns themselves.

    ``readings`` must come straight from stored files, whose row positions tell
    copies apart.
    """
    keys = list(ROW_KEYS)
    place = {"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    per_file = Window.partitionBy("file_name")
    superseded = (readings.groupBy("file_name", "landed_at").agg(F.lit(1))
                  .withColumn("_newest", F.max("landed_at").over(per_file))
                  .where(F.col("landed_at") < F.col("_newest")).select("file_name", "landed_at"))
    # Without the repartition each task would first try to combine hashes that hardly ever repeat.
    again = (readings.select(F.xxhash64(*keys).alias("_hash")).repartition("_hash")
             .groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"))
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*place))
    surplus = (readings.select(*keys, F.xxhash64(*keys).alias("_hash"), *[c.alias(n) for n, c in place.items()])
               .dropna(subset=keys).join(again, "_hash", "left_semi")
               .withColumn("_nth", nth).where("_nth > 1")
               .groupBy("_file", F.bitmap_bucket_number("_row").alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_row")).alias("_bits"))
               .select("_file", "_bucket", _bytes("_bits").alias("_copies")))
    position = F.bitmap_bit_position("_row")
    is_copy = F.getbit(F.get("_copies", F.shiftright(position, 3).cast("int")), (position % 8).cast("int")) == 1
    return (readings.withColumns(place).withColumn("_bucket", F.bitmap_bucket_number("_row"))
            .dropna(subset=["file_name", "landed_at"])
            .join(F.broadcast(superseded), ["file_name", "landed_at"], "left_anti")
            .join(F.broadcast(surplus), ["_file", "_bucket"], "left")
            .where(~F.coalesce(is_copy, F.lit(False)))
            .select(*readings.columns))


def _bytes(bitmap: str) -> Column:
    """A bitmap column as an array of its signed bytes."""
    def signed(i: Column) -> Column:
        value = F.conv(F.hex(F.substring(bitmap, i, 1)), 16, 10).cast("int")
        return F.when(value > 127, value - 256).otherwise(value).cast("tinyint")
    return F.transform(F.sequence(F.lit(1), F.length(bitmap)), signed)
