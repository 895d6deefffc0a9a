"""Near-copies by SimHash fingerprints, linked through BK-trees.

A fingerprint has a bit for every bit that is set in over half of a text's
shingle hashes; near-copies differ in few bits. Two fingerprints within the
distance agree in most of their bit groups, so each is filed under every choice of
groups that must be enough, and a BK-tree over each file finds the close pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlete_load.llm.arrays import slices, text_bytes, whole_groups
from athlete_load.llm.blocks import paired_blocks
from athlete_load.llm.components import connected_components, local_roots
from athlete_load.llm.storage import stored

HASH_SEED = 42
TREE_SIZE = 20_000
# Pairs of query and tree node that are looked at together in one task.
FRONTIER = 1_000_000


def fingerprint_texts(data: np.ndarray, at: np.ndarray, shingle: int) -> np.ndarray:
    """Fingerprint of each row of a text array, as unsigned 64-bit numbers."""
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    counts = []
    for low, high in zip(at[:-1], at[1:]):
        words = data[low:high].tobytes().lower().split()  # ASCII letters and white space only
        before = len(hashes)
        if len(words) >= shingle:
            hashes += [xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, zip(*(words[i:] for i in range(shingle))))]
        elif words:
            hashes.append(xxh64_intdigest(b" ".join(words), HASH_SEED))
        counts.append(len(hashes) - before)
    n = np.array(counts)
    result = np.zeros(len(n), np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        major = 2 * _bit_counts(np.array(hashes, "<u8"), n[some]) > n[some, None]
        result[some] = np.packbits(major, axis=1, bitorder="little").view("<u8").ravel()
    return result


def _bit_counts(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How many of each text's hashes set each bit: (texts, 64), for runs of ``n`` hashes.

    Every eighth bit is added up at once, in the eight bytes of one number, over
    parts of up to 255 hashes, so that no byte overflows.
    """
    parts = -(-n // 255)
    first = np.cumsum(parts) - parts
    starts = np.repeat(np.cumsum(n) - n, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    counts = np.empty((len(n), 8, 8), np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8)
        counts[:, :, bit] = np.add.reduceat(sums, first, axis=0, dtype=np.int64)
    return counts.reshape(len(n), 64)


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed long."""
    schema = docs.select(F.col(doc_id).alias("doc_id"), F.lit(0).cast("long").alias("fingerprint")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            found = [fingerprint_texts(data, at[low:high + 1], shingle) for low, high in slices(at, 1 << 20)]
            values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    return docs.select(doc_id, text).mapInArrow(run, schema)


class BKForest:
    """BK-trees over 64-bit values, one per shard, built and searched level by level.

    A node's children hang on it by their integer distance to it, one child for
    each distance; values with that distance go below that child.
    """

    def __init__(self, values: np.ndarray, shard: np.ndarray) -> None:
        self.values = values
        self.shards, roots, at = np.unique(shard, return_index=True, return_inverse=True)
        self.roots = roots
        node = roots[at]
        rest = np.setdiff1d(np.arange(len(values)), roots)
        slots, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(rest):
            edge = node[rest] * 65 + np.bitwise_count(values[rest] ^ values[node[rest]])
            slot, first, at = np.unique(edge, return_index=True, return_inverse=True)
            slots.append(slot)
            children.append(rest[first])
            node[rest] = rest[first][at]
            rest = np.delete(rest, first)
        order = np.argsort(np.concatenate(slots))
        self.slots, self.children = np.concatenate(slots)[order], np.concatenate(children)[order]

    def near(self, queries: np.ndarray, shard: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query index, value index) within ``radius``, in bounded parts."""
        place = np.searchsorted(self.shards, shard)
        known = np.flatnonzero(self.shards[np.minimum(place, len(self.shards) - 1)] == shard)
        stack = [(known, self.roots[place[known]])]
        while stack:
            query, node = stack.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            hit = distance <= radius
            yield query[hit], node[hit]
            # Only edges whose distance to the parent is within the radius of the query's.
            low = np.searchsorted(self.slots, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.slots, node * 65 + np.minimum(distance + radius, 64), "right")
            n = high - low
            if n.sum():
                below = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
                stack.append((np.repeat(query, n), self.children[below]))


def _bit_group_choices(distance: int) -> list[int]:
    """Masks of which one at least covers equal bits, for values within ``distance``.

    The 64 bits are cut into distance + 2 groups. Differing bits spoil ``distance``
    groups at most, so two are equal at least.
    """
    n = distance + 2
    edges = [64 * i // n for i in range(n + 1)]
    groups = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(groups, 2)]


def close_links(values: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that join all ``value``s within ``distance`` bits, directly or by steps."""
    masks = [m - (1 << 64) if m >> 63 else m for m in _bit_group_choices(distance)]
    filed = values.select("value", F.posexplode(F.array(*[
        F.col("value").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("choice", "part"))
    keys = ["choice", "part", "first", "second"]
    met = paired_blocks(filed, ["choice", "part"], "value", TREE_SIZE)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            columns = [table[k].to_numpy() for k in keys]
            change = np.zeros(table.num_rows, bool)
            for c in columns:
                change[1:] |= c[1:] != c[:-1]
            shard = np.cumsum(change)
            value = table["value"].to_numpy().view(np.uint64)
            member = np.flatnonzero(table["in_first"].to_numpy(zero_copy_only=False))
            query = np.flatnonzero(table["in_second"].to_numpy(zero_copy_only=False))
            forest = BKForest(value[member], shard[member])
            root = np.arange(len(value))
            for q, m in forest.near(value[query], shard[query], distance):
                a, b = root[query[q]], root[member[m]]
                root = local_roots(len(value), a, b)[root]
            linked = np.flatnonzero(value[root] != value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[linked].view(np.int64)), pa.array(value[root[linked]].view(np.int64))], ["a", "b"])

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Fingerprint and group of near-copies of every row.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over links of at most ``distance``
    differing bits. Texts without a word, null ones included, have fingerprint
    zero and are linked like others. Repeated rows each give a row. Null ids are
    passed through, and name a group only if it has no other id.
    """
    marks, _ = stored(fingerprints(docs, shingle, doc_id, text))
    texts = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    groups, _ = stored(connected_components(close_links(texts.select(F.col("fingerprint").alias("value")), distance)))
    grouped = texts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(
        F.col("doc_id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
