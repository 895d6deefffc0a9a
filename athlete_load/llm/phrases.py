"""Remove repeated phrases, found as paths of a De Bruijn graph of words.

An edge of the graph is a run of k words; it leads from its first k - 1 words to its
last. Edges that stand at two or more places of the source are repeated: hashes propose
them, and the words at both places are compared. Stretches of them meet at joints; a joint from which only one edge leads on, and to which only one
leads, doesn't branch, and the stretches on both sides are compacted into one path.
Each path keeps the place in its document where it was read, and that span is removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from athlete_load.llm.anchors import (
    among, anchor_runs, grams, numbers, ordered, read_slices, repeated_anchors, restored_id, text_blocks, united)
from athlete_load.llm.arrays import text_bytes, whole_groups
from athlete_load.llm.storage import stored

GRAM = 8
_SYMBOL = np.random.default_rng(23).integers(1, 1 << 63, 256, dtype=np.uint64)
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15


def word_places(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of a text array starts and ends, and the first word of each row."""
    solid = np.concatenate([~_WHITE[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    after = np.r_[False, solid[:-1]]
    start = np.flatnonzero(solid & (~after | cut))
    end = np.flatnonzero(after & (~solid | cut))
    return start, end, np.searchsorted(start, at)


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, rows = word_places(data, at)
    return _hashes(data, start, end), rows


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word: its bytes as digits of a number, taken from running sums."""
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(len(data), b, np.uint64)])
                for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SYMBOL[data] * up[:-1])])
    value = (sums[end] - sums[start]) * down[start]
    value = (value ^ (value >> np.uint64(32))) * np.uint64(_BASE)
    return value ^ (value >> np.uint64(29))


def _names(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A number for each word, the same for equal words only."""
    at = np.concatenate([np.zeros(1, np.int64), np.cumsum(end - start)])
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(at), pa.py_buffer(data[~_WHITE[data]])])
    return words.dictionary_encode().indices.to_numpy()


def equal_edges(hashes: np.ndarray, places: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """A class for each edge; those of one class have the same ``k`` words at their ``places``.

    Edges of one hash are compared word by word with the first of them. Where a hash
    stands for different words, its edges are told apart by the words themselves.
    """
    _, first, kind, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    several = np.flatnonzero(count[kind] > 1)
    here, there = places[several], places[first[kind[several]]]
    differ = np.zeros(len(several), bool)
    for i in range(k):
        differ |= names[here + i] != names[there + i]
    if differ.any():
        mixed = np.zeros(len(count), bool)
        mixed[kind[several[differ]]] = True
        again = np.flatnonzero(mixed[kind])
        _, own = np.unique(names[places[again][:, None] + np.arange(k)], axis=0, return_inverse=True)
        kind[again] = len(count) + own.ravel()
    return kind


def repeated_stretches(blocks: DataFrame, n_blocks: int, k: int) -> DataFrame:
    """Stretches of repeated edges: ``(block, id, copy, first, stop, head, tail)``.

    ``first`` to before ``stop`` are the places of the edges in their document;
    ``head`` and ``tail`` are hashes of the first and the last edge.
    """
    known = repeated_anchors(blocks, n_blocks, _words, k, GRAM)
    names = ["anchor", "words", "again", *_STRETCH]
    kinds = [pa.int64(), pa.binary(), pa.bool_(), pa.int32(), pa.int64(), pa.int32(), *[pa.int64()] * 4]

    def pick(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Texts of runs with a repeated anchor; equal runs of a block go out once, marked."""
        repeated, common = numbers(answers["anchors"]), numbers(answers["common"])
        out: list[list] = []
        seen: dict[bytes, range] = {}  # the rows that a text went out with
        if table.num_rows and len(repeated):
            block = table["block"][0].as_py()
            table, copy = ordered(table)
            ids = table["id"].to_numpy()
            for low, data, bounds, symbols, at in read_slices(table, _words):
                runs = anchor_runs(symbols, at, k, GRAM)
                some = np.flatnonzero(among(runs.anchor, repeated))
                if not len(some):
                    continue
                edges, text = grams(symbols, k).view(np.int64), data.tobytes()
                start, end, _ = word_places(data, bounds)

                def send(anchor: int, row: int, a: int, b: int) -> None:
                    words = text[start[a]:end[b + k - 2]]
                    new = words not in seen
                    if new:
                        seen[words] = range(len(out), len(out) + 1)
                    else:
                        for i in seen[words]:
                            out[i][2] = True
                    out.append([anchor if new else None, words if new else None, not new, block, int(ids[low + row]),
                                int(copy[low + row]), int(a - at[row]), int(b - at[row]), int(edges[a]), int(edges[b - 1])])

                often = among(runs.anchor[some], common)
                for anchor, row, first, stop, split in zip(
                        runs.anchor[some].view(np.int64).tolist(), runs.row[some].tolist(),
                        runs.first[some].tolist(), runs.stop[some].tolist(), often.tolist()):
                    whole = text[start[first]:end[stop + k - 2]]
                    if split and whole not in seen:
                        sent = len(out)
                        for a in range(first, stop):
                            send(int(edges[a]), row, a, a + 1)
                        seen[whole] = range(sent, len(out))
                    else:
                        send(anchor, row, first, stop)
        columns = list(zip(*out)) or [[]] * len(names)
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    runs = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        pick, "anchor long, words binary, again boolean, block int, id long, copy int, "
              "first long, stop long, head long, tail long")

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"], rows=4_000):
            yield from table.filter(pc.is_null(table["words"])).select(_STRETCH).to_batches()
            yield from _repeated(table.filter(pc.is_valid(table["words"])), k).to_batches()

    # Later copies within a block are repeated as a whole; a hash of their place spreads them.
    keyed = runs.withColumn("anchor", F.coalesce("anchor", F.xxhash64("id", "first")))
    return keyed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        meet, "block int, id long, copy int, first long, stop long, head long, tail long")


_STRETCH = ["block", "id", "copy", "first", "stop", "head", "tail"]


def _repeated(table: pa.Table, k: int) -> pa.Table:
    """Stretches of edges whose words stand at two places or more, among runs that are grouped by anchor."""
    if not table.num_rows:
        return table.select(_STRETCH)
    data, at = text_bytes(table["words"])
    start, end, rows = word_places(data, at)
    size = np.diff(rows) - k + 1
    run = np.repeat(np.arange(len(size)), size)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
    places = rows[run] + offset
    edges = grams(_hashes(data, start, end), k).view(np.int64)[places]
    kind = equal_edges(edges, places, _names(data, start, end), k)
    repeated = np.bincount(kind) > 1
    repeated[kind[table["again"].to_numpy(zero_copy_only=False)[run]]] = True
    inside = repeated[kind]
    joined = np.r_[False, inside[1:] & inside[:-1] & (run[1:] == run[:-1]), False]
    low, high = np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:])
    part = table.select(_STRETCH[:4]).take(pa.array(run[low]))
    first = part["first"].to_numpy() + offset[low]
    return pa.table([*part.columns[:3], *map(pa.array, (first, first + high - low + 1, edges[low], edges[high]))], _STRETCH)


def compact(stretches: DataFrame) -> DataFrame:
    """Join stretches over joints that don't branch: ``(block, id, copy, first, stop)`` per path."""
    after = stretches.select("id", "copy", F.col("first").alias("stop"), F.col("head").alias("next"))
    joints = stretches.select("id", "copy", "stop", "tail").join(after, ["id", "copy", "stop"])
    pairs = joints.groupBy("tail", "next").agg(F.lit(1).alias("one"))
    single_out = pairs.groupBy("tail").agg(F.count("*").alias("n"), F.first("next").alias("next")).where("n = 1")
    single_in = pairs.groupBy("next").agg(F.count("*").alias("n"), F.first("tail").alias("tail")).where("n = 1")
    plain = single_out.select("tail", "next").join(single_in.select("tail", "next"), ["tail", "next"])
    marked = stretches.withColumn("before", F.lag(F.struct("stop", "tail")).over(
        Window.partitionBy("id", "copy").orderBy("first")))
    marked = marked.withColumn("from_tail", F.when(F.col("before.stop") == F.col("first"), F.col("before.tail")))
    # Only stretches that follow another one at once can be joined to it.
    linked = marked.where("from_tail IS NOT NULL").join(
        plain.select(F.col("tail").alias("from_tail"), F.col("next").alias("head"), F.lit(1).alias("joined")),
        ["from_tail", "head"], "left").unionByName(marked.where("from_tail IS NULL"), allowMissingColumns=True)
    path = F.sum(F.when(F.col("joined").isNull(), 1).otherwise(0)).over(
        Window.partitionBy("id", "copy").orderBy("first"))
    return linked.withColumn("path", path).groupBy("block", "id", "copy", "path").agg(
        F.min("first").alias("first"), F.max("stop").alias("stop")).drop("path")


def remove_phrases(docs: DataFrame, k: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that lies in a run of ``k`` words which stands anywhere else too.

    All occurrences go, the first included. Runs are judged on the input, may
    overlap, and never cross documents. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the other words with one space between them. Words
    end at ASCII white space. Null and empty texts have no words. Rows of one id
    count as documents of their own.
    """
    blocks, n_blocks = text_blocks(docs, doc_id, text)
    paths = compact(stored(repeated_stretches(blocks, n_blocks, k))[0])

    def cut(table: pa.Table, paths: pa.Table) -> pa.Table:
        table, copy = ordered(table)
        ids = table["id"].to_numpy()
        data, at = text_bytes(table["body"])
        row = np.searchsorted(ids, paths["id"].to_numpy()) + paths["copy"].to_numpy()
        by_row = np.argsort(row, kind="stable")
        first, stop = paths["first"].to_numpy()[by_row], paths["stop"].to_numpy()[by_row] + k - 1
        cuts = np.searchsorted(row[by_row], np.arange(len(ids) + 1))
        n_words, n_removed, kept = [], [], []
        for i in range(len(ids)):
            words = data[at[i]:at[i + 1]].tobytes().split()
            n_words.append(len(words))
            if cuts[i] < cuts[i + 1]:
                edges = np.column_stack(united(first[cuts[i]:cuts[i + 1]], stop[cuts[i]:cuts[i + 1]])).ravel().tolist()
                words = [w for a, b in zip([0, *edges[1::2]], [*edges[::2], len(words)]) for w in words[a:b]]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.table({"id": table["id"], "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    return blocks.groupBy("block").cogroup(paths.groupBy("block")).applyInArrow(
        cut, "id long, n_words long, n_removed long, kept string").select(
        restored_id(doc_id), "n_words", "n_removed", "kept")
