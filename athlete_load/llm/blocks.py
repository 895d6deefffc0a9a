"""Compare all rows of a key with each other in bounded blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(rows: DataFrame, keys: Sequence[str], item: str, size: int) -> DataFrame:
    """Deal each key's rows into blocks, and give each pair of blocks a group of its own.

    A key with n rows has n / ``size`` blocks. Its row goes to every pair that its
    block takes part in: ``first`` and ``second`` name the pair, ``in_first`` and
    ``in_second`` say on which side the row stands (on both, where a block meets
    itself). A group thus has some 2 x ``size`` rows at most, however large the
    key is. Keys with a single row are left out.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    dealt = rows.join(counts, list(keys)).withColumn("n_blocks", F.ceil(F.col("n_rows") / size)).withColumn(
        "own", F.pmod(F.xxhash64(item, F.lit(11)), "n_blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    return met.select(
        *rows.columns, F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
        (F.col("own") <= F.col("other")).alias("in_first"), (F.col("own") >= F.col("other")).alias("in_second"))
