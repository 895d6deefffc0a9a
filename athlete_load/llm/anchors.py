"""Find text that stands in more than one place, without comparing places.

A window of n symbols (bytes or words) is filed under its anchor: the least hash of
the short grams in it. Equal windows have equal anchors, and neighbouring windows
mostly share theirs, so a text becomes a row of overlapping runs, one per anchor.
Only runs whose anchor occurs again are looked at further.

Documents are dealt into blocks of bounded size. A block asks for each of its
anchors once, however often it has it, and is told which of them occur again; so
a passage that half of all documents share costs one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlete_load.llm.arrays import slices, text_bytes

BLOCK_BYTES = 8_000_000
# Anchors with more runs than this are common passages; their windows are filed one
# by one under their own hash, and so spread over many groups.
COMMON_RUNS = 20_000

_ODD = np.random.default_rng(17).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_NO_ID = -(1 << 63)


def grams(symbols: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` symbols from each place on, built from hashes of halves."""
    done, size, power, k = None, 0, symbols, 0
    while n >> k:
        if n >> k & 1:
            if done is None:
                done, size = power, 1 << k
            else:
                keep = len(power) - size
                done = _mixed(done[:max(keep, 0)] * _ODD[k] + power[size:])
                size += 1 << k
        step = 1 << k
        if n >> (k + 1):
            power = _mixed(power[:-step] * _ODD[32 + k] + power[step:])
        k += 1
    return done


def _mixed(x: np.ndarray) -> np.ndarray:
    return x ^ (x >> np.uint64(31))


def _least(x: np.ndarray, n: int, pick: Callable = np.minimum) -> np.ndarray:
    """Least of the ``n`` values from each place on."""
    size = 1
    while 2 * size <= n:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[:len(x) - (n - size)], x[n - size:]) if size < n else x


class Runs(NamedTuple):
    """Runs of windows that share an anchor: ``first`` to before ``stop``, in ``row``."""

    anchor: np.ndarray
    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    twice: np.ndarray  # the anchor stands in the run's text more than once


def anchor_runs(symbols: np.ndarray, at: np.ndarray, window: int, gram: int) -> Runs:
    """The runs of all rows ``symbols[at[i]:at[i + 1]]``; no window crosses rows."""
    none = np.zeros(0, np.int64)
    if len(symbols) < window:
        return Runs(none.astype(np.uint64), none, none, none, none.astype(bool))
    span = window - gram + 1
    hashes = grams(symbols, gram)
    least = _least(hashes, span)
    edge = np.zeros(len(symbols) + 1, np.int8)
    long = np.flatnonzero(np.diff(at) >= window)
    edge[at[long]] += 1
    edge[at[long + 1] - window + 1] -= 1
    inside = np.cumsum(edge[:len(least)], dtype=np.int8).astype(bool)
    same = np.r_[False, inside[1:] & inside[:-1] & (least[1:] == least[:-1]), False]
    first, stop = np.flatnonzero(inside & ~same[:-1]), np.flatnonzero(inside & ~same[1:]) + 1
    bound = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    anchors = np.flatnonzero(hashes == _least(bound, span, np.maximum))
    twin = np.flatnonzero((hashes[anchors[1:]] == hashes[anchors[:-1]]) & (np.diff(anchors) <= span))
    twice = np.searchsorted(anchors[twin + 1], stop + span - 1) > np.searchsorted(anchors[twin], first)
    return Runs(least[first], np.searchsorted(at, first, "right") - 1, first, stop, twice)


def text_blocks(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """``(block, id, body)`` with each block's rows together, and the number of blocks.

    A null id stands as the least number.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text).alias("body"))
    return rows.select(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("block"), "id", "body").repartition(
        "block"), n


def restored_id(name: str) -> F.Column:
    return F.nullif(F.col("id"), F.lit(_NO_ID)).alias(name)


def ordered(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A block's rows by id and text, and each row's number among those of its id."""
    table = table.combine_chunks().sort_by([("id", "ascending"), ("body", "ascending")])
    ids = table["id"].to_numpy()
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, int)
    return table, np.arange(len(ids)) - np.repeat(starts, np.diff(np.r_[starts, len(ids)]))


# Reads a slice of a text array as symbols: their array and where each row starts.
Reader = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def read_slices(table: pa.Table, read: Reader) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, bytes, byte offsets, symbols and symbol offsets of bounded slices of a block."""
    data, at = text_bytes(table["body"])
    for low, high in slices(at, 1 << 19):
        part, inner = data[at[low]:at[high]], at[low:high + 1] - at[low]
        yield low, part, inner, *read(part, inner)


def repeated_anchors(blocks: DataFrame, n_blocks: int, read: Reader, window: int, gram: int) -> DataFrame:
    """``(block, anchors, common)``: the anchors of each block that occur again anywhere."""

    def ask(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        found = [anchor_runs(*symbols, window, gram) for _, _, _, *symbols in read_slices(table, read)]
        anchors, counts = np.unique(np.concatenate([r.anchor for r in found]), return_counts=True)
        counts += np.isin(anchors, np.concatenate([r.anchor[r.twice] for r in found]))
        bucket = (anchors % np.uint64(n_blocks)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0, True]) if len(order) else np.zeros(1, int)
        parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({
            "bucket": pa.array([bucket[p[0]] for p in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int32()),
            "anchors": pa.array([anchors[p].tobytes() for p in parts], pa.binary()),
            "runs": pa.array([counts[p].astype(np.int32).tobytes() for p in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, np.uint64) for x in table["anchors"].to_pylist()]
        runs = np.concatenate([np.frombuffer(x, np.int32) for x in table["runs"].to_pylist()])
        _, at = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(at, runs)
        marks = np.split(at, np.cumsum([len(a) for a in asked])[:-1])
        return pa.table({
            "block": table["block"],
            "anchors": pa.array([a[total[m] > 1].tobytes() for a, m in zip(asked, marks)], pa.binary()),
            "common": pa.array([a[total[m] > COMMON_RUNS].tobytes() for a, m in zip(asked, marks)], pa.binary())})

    return blocks.groupBy("block").applyInArrow(
        ask, "bucket int, block int, anchors binary, runs binary").groupBy("bucket").applyInArrow(
        answer, "block int, anchors binary, common binary")


def numbers(column: pa.ChunkedArray) -> np.ndarray:
    """All 64-bit numbers in a column of byte strings, sorted."""
    return np.sort(np.frombuffer(b"".join(column.to_pylist()), np.uint64))


def among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``found``."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def united(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined, in order."""
    if not len(first):
        return first, stop
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.r_[True, first[1:] > reach[:-1]])
    return first[new], reach[np.r_[new[1:] - 1, len(first) - 1]]
