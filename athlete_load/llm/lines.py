"""Remove lines that other documents hold too, such as menus, notices and signatures.

Lines are normalised and hashed, and the documents of each hash counted. A line that
enough documents hold stays only in the first of them. Only hashes and places travel;
a document's text is cut where it is, once the places of its dropped lines are known.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlete_load.llm.storage import stored

LEAST_CHARS = 10   # shorter lines stay
# A hash with more than this share of all lines is joined by a broadcast: there are
# 1 / COMMON_SHARE such hashes at most. The others are small enough for a shuffle.
COMMON_SHARE = 1 / 2_000
_WHITE = " \t\n\x0b\f\r"
_NO_ID = -(1 << 63)


def line_keys(text: Column) -> Column:
    """Each line of a text without outer white space and with A-Z in lower case."""
    bare = F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(_WHITE)))
    # ``lower`` is much faster, and the same where all characters are ASCII.
    return F.transform(bare, lambda line: F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)))


def remove_lines(docs: DataFrame, documents: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop lines that ``documents`` or more documents hold, except from the one with the smallest id.

    That document keeps all its copies of the line. Lines are compared by ``line_keys``;
    those of under ``LEAST_CHARS`` characters always stay. Returns ``doc_id``,
    ``n_lines``, ``n_dropped`` and ``kept``, the other lines joined by newlines. A null
    or empty text is one empty line. Every row gives a row: rows that repeat an id keep
    the lines of that id alike. A null id is smaller than all others.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("id"), F.coalesce(
        F.col(text), F.lit("")).alias("body")).withColumn("row_key", F.xxhash64("body"))
    hashes = F.transform(line_keys(F.col("body")), lambda key: F.when(F.length(key) >= LEAST_CHARS, F.md5(key)))
    hashed, _ = stored(rows.select("id", "row_key", hashes.alias("lines")))
    # A document counts once for a line, and a task sends one row for a line that it sees often.
    holders = hashed.select("id", F.explode(F.array_distinct("lines")).alias("line")).where("line IS NOT NULL").groupBy(
        "line").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    shared, _ = stored(holders.where(F.col("n") >= documents))

    places = hashed.select("id", "row_key", F.posexplode("lines").alias("at", "line")).where("line IS NOT NULL")
    total = hashed.agg(F.sum(F.size("lines"))).first()[0] or 0
    often = F.col("n") > total * COMMON_SHARE
    common = F.broadcast(shared.where(often))
    found = places.join(common, "line").unionByName(
        places.join(common, "line", "left_anti").join(shared.where(~often), "line"))
    dropped = found.where("id <> first").groupBy("id", "row_key").agg(F.array_sort(F.collect_set("at")).alias("dropped"))

    lines = F.split("body", "\n")
    # The runs of lines between dropped ones.
    runs = F.transform(F.arrays_zip(
        F.concat(F.array(F.lit(-1)), "dropped").alias("after"), F.concat("dropped", F.array(F.size(lines))).alias("to")),
        lambda r: F.slice(lines, r["after"] + 2, r["to"] - r["after"] - 1))
    whole = F.col("dropped").isNull()
    return rows.join(dropped, ["id", "row_key"], "left").select(
        F.nullif("id", F.lit(_NO_ID)).alias(doc_id), F.size(lines).cast("long").alias("n_lines"),
        F.when(whole, 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.when(whole, F.col("body")).otherwise(F.array_join(F.flatten(runs), "\n")).alias("kept"))
