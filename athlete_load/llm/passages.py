"""Remove repeated passages, found as intervals of an enhanced suffix array.

Runs of text that share an anchor (see ``anchors``) meet in one task. Their suffixes
are sorted; neighbours' common prefixes form a tree of intervals, which a stack scan
visits. An interval whose members have different bytes before them is a maximal
repeat, with all its occurrences; one with equal bytes before them only repeats a
longer one. Of every maximal repeat the earliest occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from athlete_load.llm.anchors import (
    among, anchor_runs, numbers, ordered, read_slices, repeated_anchors, restored_id, text_blocks, united)
from athlete_load.llm.arrays import text_bytes, whole_groups

GRAM = 32
_SYMBOL = np.random.default_rng(19).integers(1, 1 << 63, 256, dtype=np.uint64)
_STOP = 0xFF  # a byte that UTF-8 never has


def _bytes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _SYMBOL[data], at


def suffix_array(data: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, and the common prefix with the next one.

    Ranks by 8 bytes are doubled until they tell all suffixes apart, or cover the
    ``longest`` string; the kept ranks then give the prefixes.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[:n]).view(">u8").ravel().astype(np.uint64)
    key, depth, levels = words, 8, []
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.zeros(n + 1, np.int64)
        rank[order] = np.cumsum(np.r_[1, ranked[1:] != ranked[:-1]])
        levels.append((depth, rank))
        if depth >= longest or rank[order[-1]] == n:
            break
        key = rank[:n] * (n + 1) + np.concatenate([rank[depth:n], np.zeros(min(depth, n), np.int64)])
        depth *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for depth, rank in levels[::-1]:
        same = rank[np.minimum(a, n)] == rank[np.minimum(b, n)]
        same &= (a < n) & (b < n)
        for x in (a, b, common):
            x[same] += depth
    differ = np.where((a < n) & (b < n), words[np.minimum(a, n - 1)] ^ words[np.minimum(b, n - 1)], 1 << 63)
    for bits in range(8, 64, 8):
        common += differ < np.uint64(1 << (64 - bits))
    return order, common


def maximal_repeats(data: np.ndarray, left: np.ndarray, least: int,
                    age: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[int]]]:
    """Length and all places of each maximal repeat, and those it is the longest earlier match of.

    ``data`` holds strings that end with a stop byte; ``left`` is how many bytes of its
    string each place has from there on; ``age`` orders the places. Intervals within an
    interval come first, and hand only their earliest place on to it, so the third parts
    together name each place once at most.
    """
    order, common = suffix_array(data, int(left.max()))
    inside = np.flatnonzero(left[order] >= least)
    if len(inside) < 2:
        return
    # Places too near their string's end never stand between two that share enough.
    common = np.minimum.reduceat(common[:inside[-1]], inside[:-1])
    order = order[inside]
    common = np.minimum(common, np.minimum(left[order[:-1]], left[order[1:]]))
    before = np.where(order > 0, data[order - 1], _STOP)
    differs = (before[1:] != before[:-1]) | (before[1:] == _STOP)
    changes = np.concatenate([[0], np.cumsum(differs)])
    shared = np.r_[False, common >= least, False]
    starts = np.flatnonzero(~shared[:-1] & shared[1:])
    ends = np.flatnonzero(shared[:-1] & ~shared[1:])
    some = changes[ends] > changes[starts]
    for low, high in zip(starts[some].tolist(), ends[some].tolist()):
        ages = age[order[low:high + 1]].tolist()
        stack: list[tuple[int, int, list[int]]] = []
        for at, depth in enumerate([*common[low:high].tolist(), 0], low):
            first, carried = at, at
            while stack and stack[-1][0] > depth:
                length, first, open_ = stack.pop()
                open_.append(carried)
                carried = min(open_, key=lambda i: ages[i - low])
                if changes[at] > changes[first]:
                    yield length, order[first:at + 1], [int(order[i]) for i in open_ if i != carried]
            if stack and stack[-1][0] == depth:
                stack[-1][2].append(carried)
            elif depth:
                stack.append((depth, first, [carried]))


def repeated_spans(blocks: DataFrame, n_blocks: int, least: int) -> DataFrame:
    """Spans ``(block, id, copy, first, stop)`` of bytes that also stand earlier, in strings of ``least`` bytes."""
    known = repeated_anchors(blocks, n_blocks, _bytes, least, GRAM)
    names = ["anchor", "body", "twice", "block", "id", "copy", "first", "stop"]

    def pick(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Strings of repeated anchors, equal ones once; later copies are spans already."""
        repeated, common = numbers(answers["anchors"]), numbers(answers["common"])
        out: list[tuple] = []
        if table.num_rows and len(repeated):
            block = table["block"][0].as_py()
            table, copy = ordered(table)
            ids, seen = table["id"].to_numpy(), set()
            for low, data, at, *symbols in read_slices(table, _bytes):
                runs, body = anchor_runs(*symbols, least, GRAM), data.tobytes()
                some = np.flatnonzero(among(runs.anchor, repeated))
                often = among(runs.anchor[some], common)
                for anchor, row, first, stop, twice, split in zip(
                        runs.anchor[some].view(np.int64).tolist(), runs.row[some].tolist(), runs.first[some].tolist(),
                        runs.stop[some].tolist(), runs.twice[some].tolist(), often.tolist()):
                    where = (block, int(ids[low + row]), int(copy[low + row]))
                    whole = body[first:stop + least - 1]
                    # A run seen before is one span, however common its anchor.
                    split &= whole not in seen
                    for a, b in zip(range(first, stop), range(first + 1, stop + 1)) if split else [(first, stop)]:
                        string, place = body[a:b + least - 1], int(a - at[row])
                        new = string not in seen
                        seen.add(string)
                        key = hash_of(string) if split else anchor
                        out.append((key if new else None, string if new else None, twice and not split, *where,
                                    place, place + len(string)))
                    seen.add(whole)
        columns = list(zip(*out)) or [[]] * len(names)
        return pa.table([pa.array(c, t) for c, t in zip(columns, _STRINGS)], names)

    strings = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        pick, "anchor long, body binary, twice boolean, block int, id long, copy int, first long, stop long")

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"], rows=4_000):
            later = table.filter(pc.is_null(table["body"]))
            yield from later.select(names[3:]).to_batches()
            yield from _spans(table.filter(pc.is_valid(table["body"])), least)

    # Rows without an anchor are finished spans; a hash of their place spreads them.
    from pyspark.sql import functions as F
    keyed = strings.withColumn("anchor", F.coalesce("anchor", F.xxhash64("id", "first")))
    return keyed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        meet, "block int, id long, copy int, first long, stop long")


_STRINGS = [pa.int64(), pa.binary(), pa.bool_(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]


def hash_of(string: bytes) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(string) - (1 << 63)


def _spans(table: pa.Table, least: int) -> Iterator[pa.RecordBatch]:
    """Later occurrences of all repeats among strings that are grouped by anchor."""
    if not table.num_rows:
        return
    place = [table[c].to_numpy() for c in ("id", "copy", "first")]
    text = table["body"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort((*place[::-1], text))
    new = np.r_[True, text[order][1:] != text[order][:-1]]
    yield from _batch(table, order[~new], 0, None)
    # One of each different string is left; strings alone with their anchor can only repeat themselves.
    kept = np.sort(order[new])
    anchor = table["anchor"].to_numpy()[kept]
    _, at, n = np.unique(anchor, return_inverse=True, return_counts=True)
    kept = kept[(n[at] > 1) | table["twice"].to_numpy(zero_copy_only=False)[kept]]
    if not len(kept):
        return
    bodies = [b + b"\xff" for b in table["body"].take(pa.array(kept)).to_pylist()]
    data = np.frombuffer(b"".join(bodies), np.uint8)
    size = np.array([len(b) for b in bodies])
    end = np.cumsum(size)
    string = np.repeat(np.arange(len(size)), size)
    left = np.repeat(end - 1, size) - np.arange(len(data))
    offset = np.arange(len(data)) - np.repeat(end - size, size)
    age = np.empty(len(data), np.int64)
    row = kept[string]
    age[np.lexsort((place[2][row] + offset, place[1][row], place[0][row]))] = np.arange(len(data))
    places: list[int] = []
    lengths: list[int] = []
    for length, _, later in maximal_repeats(data, left, least, age):
        places += later
        lengths += [length] * len(later)
    if places:
        found = np.array(places)
        length = np.array(lengths)
        # Spans of one string, joined.
        first, stop = united(found, found + length)
        yield from _batch(table, kept[string[first]], offset[first], stop - first)


def _batch(table: pa.Table, rows: np.ndarray, offset: np.ndarray | int, length: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    part = table.select(["block", "id", "copy", "first", "stop"]).take(pa.array(rows))
    first = part["first"].to_numpy() + offset
    stop = part["stop"].to_numpy() if length is None else first + length
    yield from pa.table([part["block"], part["id"], part["copy"], pa.array(first), pa.array(stop)],
                        ["block", "id", "copy", "first", "stop"]).to_batches()


def remove_passages(docs: DataFrame, least: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``least`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one.
    Repeats are judged on the input, may overlap, and never cross documents.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed
    runs) and ``kept``, the remaining bytes. Null texts are empty. Rows of one id
    are ordered by text; a null id comes first.
    """
    blocks, n_blocks = text_blocks(docs, doc_id, text)
    spans = repeated_spans(blocks, n_blocks, least)

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        table, copy = ordered(table)
        data, at = text_bytes(table["body"])
        first, stop = _absolute(table, copy, spans, at)
        removed, n_spans = np.zeros(table.num_rows, np.int64), np.zeros(table.num_rows, np.int64)
        row = np.searchsorted(at, first, "right") - 1
        np.add.at(removed, row, stop - first)
        np.add.at(n_spans, row, 1)
        kept = []
        cuts = np.searchsorted(first, at)
        for i, (low, high) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            a, b = cuts[i], cuts[i + 1]
            edges = [low, *np.column_stack([first[a:b], stop[a:b]]).ravel().tolist(), high]
            kept.append(b"".join(data[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2])))
        return pa.table({"id": table["id"], "n_bytes": pa.array(np.diff(at)), "n_removed": pa.array(removed),
                         "n_spans": pa.array(n_spans), "kept": pa.array(kept, pa.binary())})

    return blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").select(
        restored_id(doc_id), "n_bytes", "n_removed", "n_spans", "kept")


def _absolute(table: pa.Table, copy: np.ndarray, spans: pa.Table, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of a block's documents as places in the block's array, joined within each document."""
    ids = table["id"].to_numpy()
    row = np.searchsorted(ids, spans["id"].to_numpy()) + spans["copy"].to_numpy()
    # Documents are set one place apart, so that spans of neighbours don't touch.
    first, stop = united(at[row] + row + spans["first"].to_numpy(), at[row] + row + spans["stop"].to_numpy())
    row = np.searchsorted(at + np.arange(len(at)), first, "right") - 1
    return first - row, stop - row
