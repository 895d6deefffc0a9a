"""Ordered per-athlete series without whole-series tasks.

A series is every sample of one (session, athlete), in file order. Computing
over a series with ``Window.partitionBy(session, athlete)`` would put a whole
series, however large, into one task. A mislabelled session code or a device
left recording can make one series hold a large share of all rows, so the jobs
never do that. Instead:

* ``number_series`` gives every row its position ``seq`` in the series with a
  two-level scheme: each block of source lines notes which of its lines the
  series has, as bits (a map-side combined aggregate); block offsets are a
  running sum of their counts over the small block table, and each row adds the
  number of lines up to its own in the block. No row is sorted for it.
* ``chunk_series`` cuts the numbered series into chunks of ``chunk_rows`` rows
  and copies the last ``halo_rows`` rows of each chunk into the next one, so
  that lags and trailing windows of up to ``halo_rows`` rows are computed
  inside one bounded window partition. Halo copies are marked ``_own = false``
  and are dropped from every result.
* ``carry_prefix`` carries running totals (active clock, missing-value counts)
  from earlier chunks through a table with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
OWN = "_own"
BLOCK = "_blk"
# What a row needs of its block to find its place in the series.
PLACES = ("_words", "_before", "_off")
MAX_BLOCK_LINES = 1_024
# Rows that a task takes on average, at most. A row takes up to 500 bytes of its memory.
TASK_ROWS = 500_000


def dealt(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Deal ``df``, which has about ``rows`` rows, by ``keys`` to enough tasks for their number.

    Left to itself, Spark merges partitions up to a compressed size. Samples compress so
    well that such a partition can hold millions of them. More than ``TASK_ROWS`` rows are
    therefore dealt to a fixed number of tasks, so that a task's memory doesn't grow with the table.
    Fewer rows stay where they are.
    """
    if rows <= TASK_ROWS:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // TASK_ROWS)), *keys)


def number_series(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  block_lines: int) -> DataFrame:
    """Add ``seq``: 1, 2, 3 ... in ``order`` within each series of ``keys``.

    The last ``order`` column must be an integer line number that, together with
    the other ``order`` columns, identifies a row within its series.

    A block covers ``block_lines`` lines, ``MAX_BLOCK_LINES`` at most. Its row of the
    block table holds one bit for each line, in 64-bit words, so gaps and lines of
    other series in between make no difference. The table is joined back on the block
    key: broadcast while the planner's size estimate allows, else by a shuffle.
    """
    *outer, line = order
    rows = in_blocks(df, line, block_lines)
    block_key = [*keys, *outer, BLOCK]
    offsets = block_offsets(line_blocks(rows, block_key, block_lines), keys, [*outer, BLOCK])
    return placed(rows.join(offsets.select(*block_key, *PLACES), block_key))


def in_blocks(df: DataFrame, line: str, block_lines: int) -> DataFrame:
    """Add each row's block of lines and its line's place in the block."""
    block = min(int(block_lines), MAX_BLOCK_LINES)
    return df.withColumn(BLOCK, F.floor(F.col(line) / F.lit(block)).cast("long")).withColumn(
        "_bit", (F.col(line) - F.col(BLOCK) * block).cast("int"))


def line_blocks(rows: DataFrame, block_key: Sequence[str], block_lines: int) -> DataFrame:
    """The block table of ``in_blocks`` rows: the lines of each block as bits, and their number.

    Copies of a line set the same bit, so they count once.
    """
    words = range(-(-min(int(block_lines), MAX_BLOCK_LINES) // 64))
    blocks = rows.groupBy(*block_key).agg(*[
        F.expr(f"bit_or(IF(_bit div 64 = {w}, shiftleft(1L, _bit % 64), 0L)) AS _word{w}") for w in words])
    counts = [f"bit_count(_word{w})" for w in words]
    return blocks.select(
        *block_key, F.array(*[f"_word{w}" for w in words]).alias("_words"),
        # Lines of the series before each word, in the block.
        F.expr(f"array({', '.join(' + '.join(['0', *counts[:w]]) for w in words)})").alias("_before"),
        F.expr(" + ".join(counts)).cast("long").alias("_lines"))


def block_offsets(blocks: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add to each block the number of lines in all earlier blocks of its series."""
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("_off", F.coalesce(F.sum("_lines").over(before), F.lit(0)))


def placed(rows: DataFrame) -> DataFrame:
    """``seq`` of rows that were joined with their blocks' ``PLACES``."""
    in_word = "bit_count(get(_words, _bit div 64) & shiftrightunsigned(-1L, 63 - _bit % 64))"
    return rows.withColumn("seq", F.expr(f"_off + get(_before, _bit div 64) + {in_word}")).drop(BLOCK, "_bit", *PLACES)


def chunk_series(df: DataFrame, chunk_rows: int, halo_rows: int) -> DataFrame:
    """Assign rows to chunks of consecutive ``seq`` and replicate halos forward.

    A row at position p = seq - 1 belongs to chunk p // chunk_rows and is also
    copied into each later chunk whose first ``halo_rows`` predecessors include it.
    """
    pos = F.col("seq") - F.lit(1)
    own = F.floor(pos / F.lit(int(chunk_rows))).cast("long")
    last = F.floor((pos + F.lit(int(halo_rows))) / F.lit(int(chunk_rows))).cast("long")
    return (
        df.withColumn("_own_chunk", own)
        .withColumn(CHUNK, F.explode(F.sequence(own, last)))
        .withColumn(OWN, F.col(CHUNK) == F.col("_own_chunk"))
        .drop("_own_chunk")
    )


def chunk_window(keys: Sequence[str]):
    """Window over one chunk (with its halo) of a series, in series order."""
    return Window.partitionBy(*keys, CHUNK).orderBy("seq")


def running(keys: Sequence[str]):
    return chunk_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def carry_prefix(chunked: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]) -> DataFrame:
    """Per (series, chunk), the sums of ``totals`` over the own rows of all earlier chunks.

    Returns columns ``keys``, ``_chunk`` and ``<name>_before`` for each total (0 for
    the first chunk). The table has one row per chunk, so its running sum over a
    series is small even for very long series.
    """
    per_chunk = chunked.filter(F.col(OWN)).groupBy(*keys, CHUNK).agg(
        *[agg.alias(name) for name, agg in totals.items()])
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(
        *keys, CHUNK,
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in totals],
    )


def with_carry(chunked: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]) -> DataFrame:
    """Join ``carry_prefix`` back onto the chunked rows (halo rows included)."""
    prefix = carry_prefix(chunked, keys, totals)
    out = chunked.join(prefix, [*keys, CHUNK], "left")
    return out.fillna(0, subset=[f"{name}_before" for name in totals])


def running_totals(chunked: DataFrame, keys: Sequence[str], values: Mapping[str, Column]) -> DataFrame:
    """Add each value's sum from the start of the series up to the row, across chunks.

    ``values`` maps the new columns' names to integer expressions, which may look back
    over the chunk's window. Halo rows hold the sum at the chunk's start.
    """
    own = chunked.withColumns({name: F.when(F.col(OWN), value).otherwise(F.lit(0)) for name, value in values.items()})
    carried = with_carry(own, keys, {f"_of{name}": F.sum(name) for name in values})
    return carried.withColumns({name: F.col(f"_of{name}_before") + F.sum(name).over(running(keys)) for name in values}
                               ).drop(*[f"_of{name}_before" for name in values])
