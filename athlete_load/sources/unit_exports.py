"""Layout-A exports: one file per athlete and session, keys in the file name.

The typed table holds one row per data line (``file_name``, ``line_no``, and the
readings). Delivery can repeat lines as exact copies and a recording may
continue in a ``(2)`` file; both are resolved here into ordered series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlete_load.functions import names
from athlete_load.functions.numbers import finite_or_null
from athlete_load.operators.joins import BROADCAST_MAX_ROWS
from athlete_load.operators.series import BLOCK, PLACES, block_offsets, dealt, in_blocks, line_blocks, placed
from athlete_load.settings import DEFAULT, Settings

SAMPLE_COLUMNS = ["session", "athlete", "seq", "t_s", "speed_ms", "accel_ms2"]


def _distinct_in_blocks(unit_rows: DataFrame, block_lines: int, rows: int | None = None) -> DataFrame:
    # Rows move to their blocks first. Before that, few lines have a copy in the same task,
    # and looking for them would hold as many lines in memory as a compact file has.
    lines = in_blocks(unit_rows, "line_no", block_lines).repartition("file_name", BLOCK)
    lines = dealt(lines, ["file_name", BLOCK], unit_rows.count() if rows is None else rows)
    return lines.dropDuplicates(["file_name", BLOCK, "line_no"])


def distinct_lines(unit_rows: DataFrame, block_lines: int = DEFAULT.block_lines) -> DataFrame:
    """One row per (file_name, line_no): repeated deliveries of a line are exact copies."""
    return _distinct_in_blocks(unit_rows, block_lines).drop(BLOCK, "_bit")


def _file_blocks(unit_rows: DataFrame, block_lines: int) -> DataFrame:
    return line_blocks(in_blocks(unit_rows, "line_no", block_lines), ["file_name", BLOCK], block_lines)


def _numbered(unit_rows: DataFrame, offsets: DataFrame, block_lines: int, keys: tuple[str, ...] = (),
              rows: int | None = None) -> DataFrame:
    """Distinct lines with ``seq``; both sides are dealt by block, so that the lines move once."""
    offsets = offsets.select("file_name", BLOCK, *keys, *PLACES).hint("shuffle_hash")
    return placed(_distinct_in_blocks(unit_rows, block_lines, rows).join(offsets, ["file_name", BLOCK]))


def numbered_lines(unit_rows: DataFrame, block_lines: int = DEFAULT.block_lines) -> DataFrame:
    """Distinct lines, numbered 1, 2, 3 ... within each file as ``seq``."""
    return _numbered(unit_rows, block_offsets(_file_blocks(unit_rows, block_lines), ["file_name"], [BLOCK]), block_lines)


def _key_columns(name: Column, fits: Column) -> list[Column]:
    return [
        F.when(fits, names.export_session(name)).alias("session"),
        F.when(fits, names.export_athlete(name)).alias("athlete"),
        F.when(fits, names.export_order_name(name)).alias("_order_name"),
        F.when(fits, names.export_part(name)).alias("_part"),
    ]


def name_keys(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Series keys parsed from each file name of ``files``.

    ``files`` holds one row per file with ``_rows``, its number of rows. Every
    key is gated on that per-file count: a predicate on a pure function of the
    name (such as "the name fits" or "the session is not null") would otherwise
    be moved below the per-file aggregate by the optimizer and copied onto the
    sample side of the join, so the pattern would run once per sample instead
    of once per file.
    """
    name = F.col(name_col)
    gated = files.select(
        name_col, F.when(F.col("_rows") > 0, names.export_name_fits(name)).otherwise(F.lit(False)).alias("_fits"))
    return gated.select(name_col, "_fits", *_key_columns(name, F.col("_fits")))


def with_name_keys(rows: DataFrame, name_col: str = "file_name", names_from: DataFrame | None = None,
                   max_files: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add the series keys of each row's file name.

    With up to ``max_files`` distinct files, each name is parsed once (a small
    aggregate with a map-side combine) and the keys are broadcast back onto the
    rows. With more files than that, each row's name is parsed where the row
    is: a pattern match per row costs far less than shuffling every row to join
    a file table too large to broadcast. The file names are taken from
    ``names_from`` when given (for example the undeduplicated input, whose name
    column is read without any shuffle of the rows).
    """
    source = rows if names_from is None else names_from
    files = (source.select(name_col).where(F.col(name_col).isNotNull())
             .groupBy(name_col).agg(F.count(F.lit(1)).alias("_rows")))
    if files.limit(max_files + 1).count() <= max_files:
        keyed = rows.join(F.broadcast(name_keys(files, name_col)), [name_col], "left")
        return keyed.fillna(False, subset=["_fits"])
    name = F.col(name_col)
    fits = names.export_name_fits(name)
    return rows.select("*", fits.alias("_fits"), *_key_columns(name, fits))


def fitting_lines(unit_rows: DataFrame) -> DataFrame:
    """Distinct lines of files whose names fit the export pattern, with series keys."""
    return with_name_keys(distinct_lines(unit_rows), names_from=unit_rows).filter(F.col("_fits"))


def _series_blocks(unit_rows: DataFrame, block_lines: int) -> DataFrame:
    """Blocks of lines of the files whose names fit, with series keys (see ``name_keys`` for the gate)."""
    name = F.col("file_name")
    blocks = _file_blocks(unit_rows, block_lines).withColumn(
        "_fits", F.when(F.col("_lines") > 0, names.export_name_fits(name)).otherwise(F.lit(False)))
    return blocks.select("*", *_key_columns(name, F.col("_fits"))).filter("_fits")


def series_lengths(unit_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Number of distinct lines of every (session, athlete) series, from its blocks alone."""
    return _series_blocks(unit_rows, settings.block_lines).groupBy("session", "athlete").agg(
        F.sum("_lines").alias("samples"))


def unit_series(unit_rows: DataFrame, settings: Settings = DEFAULT, *,
                keep: tuple[str, ...] = (), rows: int | None = None) -> DataFrame:
    """Ordered samples of every (session, athlete) series.

    Order within a series: file name without its ``(2)`` part, then the plain
    file before its continuation, then line number. NaN readings become null.
    ``rows`` is the number of ``unit_rows``; they are counted if it isn't given.
    """
    columns = dict.fromkeys(["file_name", "line_no", "seconds", "velocity", "acceleration", *keep])
    offsets = block_offsets(_series_blocks(unit_rows, settings.block_lines), ["session", "athlete"],
                            ["_order_name", "_part", BLOCK])
    numbered = _numbered(unit_rows.select(*columns), offsets, settings.block_lines, ("session", "athlete"), rows)
    return numbered.select(
        "session", "athlete", "seq",
        finite_or_null(F.col("seconds")).alias("t_s"),
        finite_or_null(F.col("velocity")).alias("speed_ms"),
        finite_or_null(F.col("acceleration")).alias("accel_ms2"),
        *keep,
    )
