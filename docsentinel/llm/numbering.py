"""Gapless row numbers inside groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: str, row_id: list[str], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... inside each value of ``group``.

    A group is cut into as many slices as the session has shuffle partitions,
    by a hash of ``row_id``.  Slice sizes are counted first and summed into
    offsets, so each task numbers one slice and no task ever holds a group.
    ``df`` is read twice: once for the counts, where only ``group`` and
    ``row_id`` are needed, and once for the numbers.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*row_id), F.lit(slices)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part")).count()
               .select("_group", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, "_slice").orderBy(*row_id)
    return (sliced.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_part")))
            .withColumn(out, F.col("_before") + F.row_number().over(within) - 1)
            .drop("_slice", "_group", "_part", "_before"))
