"""Merkle manifest of a dataset: one hash that proves every row.

Each row's fields are hashed to a leaf. The leaves of a group, in order, are hashed in
runs of ``FANOUT``, and so are the results, until one hash stands for the group; the
groups' hashes are joined to one root in the same way. A level is a pivot: conditional
aggregates spread the children of a node over one column for each slot. All columns
joined give the node's hash; all but a child's own slot are the siblings that its proof
needs. With these a single row can be checked against the root, without the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from athlete_load.llm.storage import stored

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SLOTS = [f"slot_{i}" for i in range(FANOUT)]
_PATH = "array<struct<before: string, after: string>>"


def leaf_hash(fields: Sequence[str]) -> Column:
    """Hash of a row's fields, each with its length in bytes before it; a null is a dash."""
    values = [F.col(f).cast("string") for f in fields]
    return _hash(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values])


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``pos``, a row's place in its ``group`` from 0, and ``n``, the group's number of rows.

    Rows are sorted over all tasks, so a large group is spread over many. Each task's
    share of a group is counted, and the shares before it are added up.
    """
    ranged = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    placed, _ = stored(ranged.withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("task", F.shiftright("at", 33))
    shares = placed.groupBy("group", "task").agg(F.min("at").alias("first"), F.count("*").alias("share"))
    group = Window.partitionBy("group")
    shares = shares.select("group", "task", F.sum("share").over(group).alias("n"), (
        F.sum("share").over(group.orderBy("task")) - F.col("share") - F.col("first")).alias("shift"))
    return placed.join(shares, ["group", "task"]).withColumn("pos", F.col("at") + F.col("shift")).drop(
        "at", "task", "shift")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes(group, pos, n, hash)``, and the last hash of each group."""
    levels, roots = [], nodes.where("n = 1").select("group", "hash")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        slot = F.col("pos") % FANOUT
        level = nodes.where("n > 1").groupBy("group", F.expr(f"pos div {FANOUT}").alias("pos")).agg(
            F.ceil(F.max("n") / FANOUT).alias("n"),
            *[F.max(F.when(slot == i, F.col("hash"))).alias(name) for i, name in enumerate(_SLOTS)])
        nodes, _ = stored(level.withColumn("hash", _hash(F.concat_ws("", *_SLOTS))))
        levels.append(nodes)
        roots = roots.unionByName(nodes.where("n = 1").select("group", "hash"))
        most = -(-most // FANOUT)
    return levels, roots


def _with_path(nodes: DataFrame, levels: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """Add to each node the columns of its group in ``tops``, and put its own siblings before their ``path``.

    The path has one entry for each run on the way up: the siblings before and after.
    """
    found = nodes.where("n = 1").join(tops, "group")
    if not levels:
        return found
    above = _with_path(levels[0], levels[1:], tops).select(
        "group", F.col("pos").alias("up"), F.struct(*_SLOTS).alias("family"), *tops.drop("group").columns)
    slot = F.col("pos") % FANOUT
    before = F.concat_ws("", *[F.when(slot > i, F.col(f"family.{name}")) for i, name in enumerate(_SLOTS)])
    after = F.concat_ws("", *[F.when(slot < i, F.col(f"family.{name}")) for i, name in enumerate(_SLOTS)])
    own = F.array(F.struct(before.alias("before"), after.alias("after")))
    inner = nodes.where("n > 1").withColumn("up", F.expr(f"pos div {FANOUT}")).join(above, ["group", "up"])
    return found.unionByName(inner.withColumn("path", F.concat(own, "path")).select(*found.columns))


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "source", order: str = "doc_id",
             keep: Sequence[str] = ()) -> DataFrame:
    """Hash tree of ``docs``: a row for each row, with all that is needed to check it alone.

    Returns ``order``, the columns ``keep``, ``leaf``, ``subroot`` (of its group),
    ``root`` (of all groups) and ``path``, the siblings on the way to the root. Groups
    are in the order of their UTF-8 bytes, rows in ``order``; nulls come first, and
    rows equal in both are ordered by their hashes. Repeated rows are leaves of their
    own. An empty table has no root.
    """
    # Null groups come first and can be joined.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    hashed, _ = stored(docs.select(key.alias("group"), F.col(order).alias("row"), F.struct(
        F.lit(0).alias("_"), *keep).alias("kept"), leaf_hash(fields).alias("hash")))
    leaves = _numbered(hashed, ["row", "hash"])
    levels, subroots = _climb(leaves)
    groups = _numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "hash"), ["name"])
    group_levels, roots = _climb(groups)
    top = roots.select("group", F.col("hash").alias("root"), F.array().cast(_PATH).alias("path"))
    tops, _ = stored(_with_path(groups, group_levels, top).select(
        F.col("name").alias("group"), F.col("hash").alias("subroot"), "root", "path"))
    return _with_path(leaves, levels, tops).select(
        F.col("row").alias(order), *[F.col("kept")[k].alias(k) for k in keep], F.col("hash").alias("leaf"),
        "subroot", "root", "path")


def siblings(path: Column) -> Column:
    """All sibling hashes of a path, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, run: _hash(run["before"], node, run["after"]))


def audit(docs: DataFrame, received: str, text: str = "text", fields: Sequence[str] = FIELDS,
          **tree: str) -> DataFrame:
    """The manifest of ``docs``, and whether the texts in column ``received`` still fit it.

    Adds to each row's hashes ``proof_sha256``, a digest of its siblings,
    ``folded_root``, the root that follows from the received text, and ``verified``,
    whether that is the true one.
    """
    same = F.col(received).eqNullSafe(F.col(text))
    claimed = F.when(~same, leaf_hash([received if f == text else f for f in fields]))
    found = manifest(docs.withColumn("claimed", claimed), fields, keep=["claimed"], **tree)
    return found.select(
        "*", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        folded(F.coalesce("claimed", "leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")).drop("claimed", "path")
