"""Text columns as byte arrays, and sorted rows as whole groups, inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and where each row starts and ends.

    Row ``i`` is ``data[at[i]:at[i + 1]]``; nulls are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, at


def slices(at: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with about ``size`` bytes each; a longer row stands alone."""
    low, n = 0, len(at) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(at, at[low] + size, "right")) - 1)
        yield low, min(high, n)
        low = high


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int = 50_000) -> Iterator[pa.Table]:
    """Regroup a partition sorted by ``keys`` into tables that split no key.

    Each table has at least ``rows`` rows, but for the last; a key with more rows
    makes a larger one.
    """
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n < rows:
            continue
        table = pa.Table.from_batches(held)
        last = np.ones(n, bool)
        for key in keys:
            values = table[key].combine_chunks().to_numpy(zero_copy_only=False)
            last &= values == values[-1]
        cut = n - int(np.argmin(last[::-1])) if not last.all() else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            n -= cut
    if n:
        yield pa.Table.from_batches(held)
