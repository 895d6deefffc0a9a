"""Uploaded squad feed CSV files, whose columns are found by their header names.

Files may order their columns differently and hold others besides. Fields may be
quoted, with quotes doubled inside; a field can't hold a line break. Texts are taken
as they are, outer spaces and the word ``NA`` included; numbers that read ``NA``,
``NaN`` or nothing are missing. A file without one of the needed columns is
quarantined with the reason and adds no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlete_load.functions import names
from athlete_load.operators.joins import join_side_table
from athlete_load.sources.raw_exports import MISSING_COLUMN, MISSING_TEXTS

HEADER_LINE = 1
TEXT_COLUMNS = {"session_id": "Session Id", "player_display_name": "Player Display Name"}
NUMBER_COLUMNS = {"elapsed_time": "Elapsed Time", "speed_ms": "Speed (m/s)"}
COLUMNS = TEXT_COLUMNS | NUMBER_COLUMNS


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, without their quotes."""
    line = F.regexp_replace(line, "\r$", "")
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'), F.lit(1))
    return F.transform(found, lambda field: F.when(
        field.startswith('"'), F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(field))


def feed_headers(lines: DataFrame) -> DataFrame:
    """Per file: where its header has each needed column (0: nowhere), and why it can't be read (null: it can)."""
    header = csv_fields(F.regexp_replace("text", "^\ufeff", ""))
    found = lines.filter(F.col("line_no") == HEADER_LINE).select("file_path", header.alias("_header")).select(
        "file_path", *[F.array_position("_header", F.lit(title)).cast("int").alias(f"_at_{name}")
                       for name, title in COLUMNS.items()])
    lacking = F.least(*[F.col(f"_at_{name}") for name in COLUMNS]) == 0
    return found.withColumn("reason", F.when(lacking, F.lit(MISSING_COLUMN)))


def feed_quarantine(lines: DataFrame) -> DataFrame:
    """Feed files that can't be read, with the reason."""
    return feed_headers(lines).filter(F.col("reason").isNotNull()).select("file_path", "reason")


def feed_rows(lines: DataFrame) -> DataFrame:
    """One typed row per data line of every readable file, as ``feed_series`` takes them.

    ``lines`` has ``file_path``, ``line_no`` and ``text``, as from ``read_landed_lines``.
    A line too short for a column has null there; without a session or player it joins no series.
    """
    readable = feed_headers(lines).filter(F.col("reason").isNull()).drop("reason")
    data = join_side_table(lines.filter(F.col("line_no") > HEADER_LINE), readable, ["file_path"], "inner")
    data = data.withColumn("_fields", csv_fields(F.col("text")))

    def field(name: str) -> Column:
        return F.try_element_at("_fields", F.col(f"_at_{name}"))

    return data.select(
        names.base_name(F.col("file_path")).alias("file_name"), F.col("line_no").alias("row_no"),
        *[field(name).alias(name) for name in TEXT_COLUMNS],
        *[F.when(~field(name).isin(*MISSING_TEXTS), field(name)).try_cast("double").alias(name)
          for name in NUMBER_COLUMNS])
