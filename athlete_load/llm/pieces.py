"""SentencePiece encoding by matching all pieces against a suffix array, and decoding.

The new words of a batch are joined to one text and its suffixes sorted. A binary
search finds the range of suffixes that start with a piece, for every piece of the
vocabulary: each is an edge from where the piece starts to where it ends. Edges are
sorted by position and relaxed from left to right. The model merges pairs of pieces
by rank, and its result is the one path on which every two neighbours, taken alone,
would stay unmerged; so an edge is taken if it fits the piece that the path to its
start ends with.

Memory is bounded however long a text or a word is: texts are parted between words, a
word longer than ``LONG_WORD`` is matched in windows and relaxed edge by edge, and what a
process remembers of earlier words has a budget in bytes.
"""

from __future__ import annotations

import re
from array import array
from collections import ChainMap
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlete_load.llm.arrays import slices, text_bytes

SPACE = "▁"  # stands for a space in pieces
CACHE_BYTES = 80 << 20  # memory for the words that a process knows, and for pairs of pieces half as much
INDEX_BYTES = 50_000    # text indexed together
PART_BYTES = 1 << 19    # text encoded together
LONG_WORD = 500         # bytes; longer words are encoded alone
_SPACE = SPACE.encode()
_ENTRY = 170            # bytes that a remembered word takes beside its text and ids


class PieceModel:
    """A merging SentencePiece model whose pieces don't run across the start of a word."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
        self.names = [model.id_to_piece(i) for i in range(n)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in range(n) if not special[i] and not model.is_byte(i)]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", self.names[i]) for i in plain):
            raise ValueError("pieces that hold a newline, or a space after other characters, aren't supported")
        self.rank = {self.names[i]: -model.get_score(i) for i in plain}
        pieces = sorted((self.names[i].encode(), i) for i in plain)
        self.width = max(len(p) for p, _ in pieces)
        self.piece = np.array([p for p, _ in pieces], f"S{self.width}")
        self.piece_id = np.array([i for _, i in pieces])
        self.size = np.array([len(p) for p, _ in pieces])
        self.size_of = np.zeros(n, np.int64)
        self.size_of[self.piece_id] = self.size
        self.beyond = np.array([p + b"\xff\xff" for p, _ in pieces], f"S{self.width + 2}")
        self.fits: dict[int, bool] = {}
        self.known: dict[bytes, bytes] = {}
        self.held = 0  # bytes that ``known`` takes
        self.spelled = [b"" if s else n.replace(SPACE, " ").encode() for n, s in zip(self.names, special)]
        for b, i in enumerate(self.byte_ids.tolist()):
            self.spelled[i] = bytes([b])

    def _merged(self, text: str) -> list[str]:
        """Merge the best-ranked pair of neighbours, the left one of equals, until none is left."""
        parts = list(text)
        ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < np.inf:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[i] = self.rank.get(parts[i] + parts[i + 1], np.inf)
        return parts

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of pieces stays as it is when merged alone; -1 on the left: the piece alone."""
        pairs, at = np.unique(left * len(self.names) + right, return_inverse=True)
        known = self.fits.get
        return np.array([self._fits(p) if (fit := known(p)) is None else fit for p in pairs.tolist()], bool)[at]

    def _fits(self, pair: int) -> bool:
        a, b = divmod(pair, len(self.names))
        alone = [self.names[b]] if a < 0 else [self.names[a], self.names[b]]
        fit = self.fits[pair] = self._merged("".join(alone)) == alone
        return fit

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of every piece in a text of characters."""
        n = len(data)
        # Suffix array by doubling: ranks by eight bytes, then pairs of ranks, until pieces are covered.
        padded = np.concatenate([data, np.zeros(self.width, np.uint8)])
        view = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n]
        key, depth = np.ascontiguousarray(view).view(">u8").ravel().astype(np.uint64), 8
        while True:
            order = np.argsort(key)
            if depth >= self.width:
                break
            ranked = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.r_[1, ranked[1:] != ranked[:-1]])
            if rank[order[-1]] == n:
                break
            key, depth = rank * (n + 1) + np.concatenate([rank[depth:], np.zeros(min(depth, n), np.int64)]), 2 * depth
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.width)[order]
        suffixes = suffixes.view(f"S{self.width}").ravel()
        low, high = np.searchsorted(suffixes, self.piece), np.searchsorted(suffixes, self.beyond)
        found = high - low
        place = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
        return order[place], np.repeat(self.piece_id, found)

    def _match(self, units: list[bytes]) -> None:
        """Encode new units together and remember them."""
        coded = [u.replace(b" ", _SPACE) for u in units]
        size = np.array([len(c) for c in coded])
        text = b"\xff".join(coded) + b"\xff"  # a byte that UTF-8 never has
        first = np.cumsum(size + 1) - size - 1
        data = np.frombuffer(text, np.uint8)
        start, piece = self._edges(data)
        # A character without a piece of its own is spelled in bytes and joins nothing.
        lone = np.zeros(len(text), bool)
        lone[start[self.size_of[piece] == self._char_size(data[start])]] = True
        begins = (data & 0xC0) != 0x80
        spelled = np.flatnonzero(begins & ~lone & (data != 0xFF))
        start = np.concatenate([start, spelled])
        piece = np.concatenate([piece, np.full(len(spelled), -2)])
        end = start + np.where(piece >= 0, self.size_of[piece], self._char_size(data[start]))
        offset = (np.arange(len(text)) - np.repeat(first, size + 1))[start]
        by = np.argsort(offset * len(text) + start)
        start, piece, end, offset = start[by], piece[by], end[by], offset[by]
        last = np.full(len(text) + 1, -3)  # the piece that the path to a place ends with; -3: none does
        last[first] = -1
        back = np.zeros(len(text) + 1, np.int64)
        cuts = np.flatnonzero(np.r_[True, offset[1:] != offset[:-1], True]) if len(offset) else [0]
        for a, b in zip(cuts[:-1], cuts[1:]):  # the same offset in all units at once
            s, p, e = start[a:b], piece[a:b], end[a:b]
            open_ = last[s] != -3
            s, p, e = s[open_], p[open_], e[open_]
            joins = p >= 0
            good = ~joins
            left = last[s[joins]]
            good[joins] = self._fit(np.where(left == -2, -1, left), p[joins])
            last[e[good]], back[e[good]] = p[good], s[good]
        # Walk all paths back together; what they pass, in order of position, is the result.
        at, passed = first + size, []
        while len(at):
            passed.append(at)
            at = back[at]
            at = at[last[at] != -1]
        ends = np.sort(np.concatenate(passed))
        ids = last[ends]
        n = np.where(ids >= 0, 1, ends - back[ends])  # a spelled character gives an id for each byte
        ids = np.repeat(ids, n)
        byte = np.repeat(back[ends], n) + np.arange(len(ids)) - np.repeat(np.cumsum(n) - n, n)
        ids = np.where(ids >= 0, ids, self.byte_ids[data[np.minimum(byte, len(data) - 1)]])
        total = np.concatenate([[0], np.cumsum(n)])
        low, high = total[np.searchsorted(ends, first, "right")], total[np.searchsorted(ends, first + size, "right")]
        flat = ids.astype("<i4").tobytes()
        self.known.update((u, flat[a:b]) for u, a, b in zip(units, (4 * low).tolist(), (4 * high).tolist()))
        self.held += len(flat) + len(text) + _ENTRY * len(units)

    @staticmethod
    def _char_size(lead: np.ndarray) -> np.ndarray:
        return 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)

    def _long(self, unit: bytes) -> bytes:
        """Encode a long unit, window after window."""
        text, none, width = unit.replace(b" ", _SPACE), -3, len(self.names)
        last = array("i", [none]) * (len(text) + 1)  # as in ``_match``
        last[0] = -1
        for low in range(0, len(text), INDEX_BYTES):
            data = np.frombuffer(text[low:low + INDEX_BYTES + self.width], np.uint8)
            start, piece = self._edges(data)
            lone = np.zeros(len(data), bool)
            lone[start[self.size_of[piece] == self._char_size(data[start])]] = True
            spelled = np.flatnonzero(((data & 0xC0) != 0x80) & ~lone)
            start = np.concatenate([start, spelled])
            size = np.concatenate([self.size_of[piece], self._char_size(data[spelled])])
            piece = np.concatenate([piece, np.full(len(spelled), -2)])
            some = np.flatnonzero(start < INDEX_BYTES)
            some = some[np.argsort(start[some], kind="stable")]
            for s, p, n in zip((low + start[some]).tolist(), piece[some].tolist(), size[some].tolist()):
                before = last[s]
                if before == none:
                    continue
                if p >= 0:
                    pair = max(before, -1) * width + p
                    fit = self.fits.get(pair)
                    if not (self._fits(pair) if fit is None else fit):
                        continue
                last[s + n] = p
        ids, at = [], len(text)
        while at:
            if (p := last[at]) >= 0:
                ids.append(p)
                at -= int(self.size_of[p])
            else:  # a character spelled in bytes
                while True:
                    at -= 1
                    ids.append(int(self.byte_ids[text[at]]))
                    if text[at] & 0xC0 != 0x80:
                        break
        return np.array(ids[::-1], "<i4").tobytes()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Piece ids of each text; a text has a space before it if it isn't the rest of another one."""
        split = [_UNITS.findall(t) for t in texts]
        if self.held > CACHE_BYTES:
            self.known.clear()
            self.held = 0
        if len(self.fits) * _ENTRY > CACHE_BYTES // 2:
            self.fits.clear()
        new: list[bytes] = []
        size, long = 0, {}
        for unit in set().union(*split).difference(self.known):
            if len(unit) > LONG_WORD:
                long[unit] = self._long(unit)
                continue
            new.append(unit)
            size += len(unit)
            if size > INDEX_BYTES:
                self._match(new)
                new, size = [], 0
        if new:
            self._match(new)
        ids = ChainMap(long, self.known) if long else self.known
        return [np.frombuffer(b"".join(map(ids.__getitem__, units)), "<i4") for units in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts before it."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode(errors="replace")


@lru_cache(maxsize=1)
def piece_model(model_file: str) -> PieceModel:
    """The model of this Python process; later tasks go on with the words it knows."""
    return PieceModel(model_file)


# Spaces and the word after them, a newline, or spaces that no word follows.
_UNITS = re.compile(rb" *[^ \n]+|\n| +")


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts that can be encoded one after another, each of bounded size but for a long word."""
    low = 0
    while cut := _BETWEEN_WORDS.search(text, low + PART_BYTES):
        yield text[low:cut.start()]
        low = cut.start()
    yield text[low:]


_BETWEEN_WORDS = re.compile(rb"(?<! ) ")


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, the ids that the SentencePiece library gives, and ``decoded``.

    ``decoded`` is the text made from the ids again: the input, but for the character
    that stands for a space in pieces, which comes back as a space. Null and empty
    texts have no ids and decode to an empty text. Input columns named like the new
    ones are replaced.
    """
    names = [c for c in docs.columns if c not in ("piece_ids", "decoded")]
    schema = docs.select(*names, F.array(F.lit(0)).alias("piece_ids"), F.lit("").alias("decoded")).schema
    place = names.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            data, at = text_bytes(batch.column(place))
            for low, high in slices(at, PART_BYTES):
                part = batch.slice(low, high - low)
                # The library puts a space before each text, and reads its own mark as a space.
                texts = [b" " + data[a:b].tobytes().replace(_SPACE, b" ") if b > a else b""
                         for a, b in zip(at[low:high].tolist(), at[low + 1:high + 1].tolist())]
                if len(texts) == 1:
                    ids = [np.concatenate([model.encode([p])[0] for p in _parts(texts[0])])]
                else:
                    ids = model.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([model.decode(i) for i in ids], pa.string())], [*names, "piece_ids", "decoded"])

    return docs.select(*names).mapInArrow(run, schema)
