"""Near-copies among embeddings, found through spherical-cap filters.

A filter is a direction; a vector passes it when it lies in the cap around it. Two
vectors with a small angle pass many of the same filters, others few. Directions
are products of codes: a vector is turned and cut in two halves, each half has its own
random directions, and every pair of them is a filter. So a few scores per half tell all
filters that a vector passes (Becker et al., "New directions in nearest neighbor
searching", 2016). Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlete_load.llm.arrays import whole_groups
from athlete_load.llm.blocks import paired_blocks
from athlete_load.llm.components import connected_components, local_roots
from athlete_load.llm.storage import stored

SHARED_FILTERS = 24.0  # filters that a pair at the least similarity shares on average
FILTER_ROWS = 250      # vectors that pass a filter on average
BLOCK_ROWS = 2_000
CODES = 16             # filters of one code pass together, so several make sure that a pair shares some


def _cap(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cosines from 1 down to -1, and the share of all directions in ``size`` dimensions at each or above."""
    angle = np.linspace(0, np.pi, 20_001)
    share = np.cumsum(np.sin((angle[1:] + angle[:-1]) / 2) ** (size - 2))
    return np.cos(angle), np.r_[0, share / share[-1]]


def filter_plan(n: int, similarity: float, size: int) -> tuple[int, float]:
    """Directions per half of each code, and the least cosine with a filter, for ``n`` vectors.

    The cosine lets ``FILTER_ROWS`` of them pass a filter; the number of filters is
    what pairs at ``similarity`` need to share ``SHARED_FILTERS``.
    """
    size = max(size, 3)
    cosine, share = _cap(size)
    least = float(np.interp(min(0.4, FILTER_ROWS / max(n, 1)), share, cosine))
    # Chance that both of a pair pass: over the first one's cosine, that of the second.
    edges = np.linspace(least, 1, 2_001)
    one = (edges[1:] + edges[:-1]) / 2
    chance = -np.diff(np.interp(-edges, -cosine, share))
    needed = (least - similarity * one) / np.sqrt(max(1 - similarity**2, 1e-12) * (1 - one**2))
    other, above = _cap(size - 1)
    both = float(chance @ np.interp(-needed, -other, above))
    return ceil(sqrt(SHARED_FILTERS / both / CODES)), least


class CapFilters:
    """The filters of vectors with ``size`` numbers; the same in every task."""

    def __init__(self, size: int, codes: int, least: float) -> None:
        rng = np.random.default_rng(size)
        half = max(1, size // 2)
        self.turned = []  # per code, the directions of both halves, turned back to the vectors' own axes
        for _ in range(CODES):
            turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
            first, second = rng.normal(size=(codes, half)), rng.normal(size=(codes, size - half))
            for c in (first, second):
                c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12)
            self.turned.append((turn[:, :half] @ first.T, turn[:, half:] @ second.T))
        self.codes, self.least = codes, least * sqrt(2)

    def passed(self, units: np.ndarray) -> list[np.ndarray]:
        """Numbers of the filters that each unit vector passes, in order."""
        found = [[] for _ in units]
        for code, (first, second) in enumerate(self.turned):
            for own, one, two in zip(found, units @ first, units @ second):
                # Only directions that pass with the other half's best one matter.
                rows, columns = np.flatnonzero(one >= self.least - two.max()), np.flatnonzero(two >= self.least - one.max())
                row, column = np.nonzero(one[rows][:, None] + two[columns] >= self.least)
                own.append((code * self.codes + rows[row]) * self.codes + columns[column])
        return [np.concatenate(own).astype(np.int32) for own in found]


def _units(column: pa.ChunkedArray) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _meet(table: pa.Table, similarity: float) -> pa.Table:
    """Links of one filter's vectors that no smaller filter has: their number and a root per vector.

    Only pairs of one vector ``in_first`` and one ``in_second`` count.
    """
    units, ids, copies = _units(table["vector"]), table["id"].to_numpy(), table["copies"].to_numpy()
    one = np.flatnonzero(table["in_first"].to_numpy(zero_copy_only=False))
    two = np.flatnonzero(table["in_second"].to_numpy(zero_copy_only=False))
    close = units[one] @ units[two].T >= similarity
    close &= ids[one][:, None] < ids[two] if table["first"][0] == table["second"][0] else True
    rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    if not len(rows):
        return _LINKS.empty_table()
    close, one, two = close[np.ix_(rows, columns)], one[rows], two[columns]
    root = local_roots(len(ids), *(x[i] for x, i in zip((one, two), np.nonzero(close))))
    # A pair is counted by the first of the filters that it shares.
    passed = table["smaller"].take(pa.array(np.concatenate([one, two]))).combine_chunks()
    owner = np.repeat(np.arange(len(passed)), passed.value_lengths().to_numpy())
    value = passed.flatten().to_numpy()
    _, column = np.unique(value, return_inverse=True)
    has = np.zeros((len(passed), column.max() + 1 if len(column) else 1), np.float32)
    has[owner, column] = 1
    close &= has[:len(one)] @ has[len(one):].T < 0.5
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, one, close @ copies[two])
    np.add.at(links, two, copies[one] @ close)
    some = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
    return pa.table([ids[some], links[some], ids[root[some]]], schema=_LINKS)


_LINKS = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def vector_groups(table: DataFrame, similarity: float = 0.9, vec_id: str = "vec_id",
                  vector: str = "embedding") -> DataFrame:
    """Links and group of every vector, by cosine in double precision.

    Returns ``vec_id``, ``n_links`` (other rows at ``similarity`` or more),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (whether that is its own). Pairs are found with high probability,
    which falls with their distance; every link found is exact. Equal vectors are
    compared once and link with each other. Null vectors, zero ones, and those with
    null or non-finite numbers have no links; nor do vectors of different lengths.
    """
    kind = table.schema[vector].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    rows = table.select(F.col(vec_id).alias("id"), F.col(vector).cast(kind).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    classes, _ = stored(rows.where(F.coalesce(sound, F.lit(False)) & F.col("id").isNotNull()).groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("row", F.monotonically_increasing_id()))
    n = classes.count()

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, CapFilters] = {}
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                if size not in known:
                    known[size] = CapFilters(size, *filter_plan(n, similarity, size))
                found = known[size].passed(_units(part["vector"]))
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array([size] * part.num_rows, pa.int32()), pa.array(found, pa.list_(pa.int32()))],
                    ["row", "size", "filters"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, keys, rows=5_000):
            marks = [groups[k].to_numpy() for k in keys]
            cuts = np.flatnonzero(np.r_[True, np.any([m[1:] != m[:-1] for m in marks], axis=0), True])
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                yield from _meet(groups.slice(a, b - a), similarity).to_batches()

    keys = ["size", "filter", "first", "second"]
    passed, _ = stored(classes.select("row", "vector").mapInArrow(spread, "row long, size int, filters array<int>"))
    # Only numbers are dealt into groups; vectors join those that have company.
    dealt = paired_blocks(passed.select("row", "size", F.posexplode("filters").alias("n_smaller", "filter")),
                          ["size", "filter"], "row", BLOCK_ROWS)
    met = dealt.join(classes.join(passed.select("row", "filters"), "row"), "row").select(
        *keys, "in_first", "in_second", "id", "copies", "vector", F.slice("filters", 1, F.col("n_smaller")).alias("smaller"),
    ).repartition(*keys).sortWithinPartitions(*keys)
    links, _ = stored(met.mapInArrow(link, "id long, links long, root long"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        groups.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "vector", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"))
