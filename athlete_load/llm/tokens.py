"""Token ids of a corpus as compact binary blocks, with a canonical Huffman code.

Documents are tokenized in id order and packed into blocks. One code for the whole
corpus comes from the global id counts. Each block is coded on its own and notes
the bit offset of every ``CHECKPOINT``-th id, so any block can be read alone, and
within it all stretches between checkpoints are decoded side by side by table.

The blocks are rows of Parquet files, so they can be kept in any store that Spark
reads: ``part`` and ``block`` give the order, ``first_id`` the ids before the
block, ``doc_ids`` and ``doc_sizes`` its documents, ``offsets`` the checkpoints,
``bits`` the code. ``lengths.parquet`` beside them has each id's code length,
from which the canonical code follows.
"""

from __future__ import annotations

import re
import string
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from athlete_load.llm.arrays import slices, text_bytes
from athlete_load.llm.storage import stored
from athlete_load.operators.joins import join_side_table

MAX_BITS = 18        # longest code; the decoding table has 2 ** MAX_BITS entries
CHECKPOINT = 512     # ids between two noted bit offsets
BLOCK_IDS = 500_000  # a block is closed at the document that reaches this many ids
END_ID = 2
CACHED_WORDS = 1_000_000
SLICE_BYTES = 1 << 20  # text whose new words are tokenized together


class WordEncoder:
    """Token ids of texts whose tokenizer never joins text across white space.

    Each different word is tokenized once and remembered; the memory is emptied
    when it is full. Where the tokenizer ignores case and starts anew at a mark
    after an ASCII letter or digit, words are told apart without regard to those.
    """

    MARK = re.compile(rb"(?=[!-/:-@[-`{-~])(?<=[A-Za-z0-9])")

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        normal, pieces = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = bool(normal) and normal.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self.parts_marks = bool(pieces) and all(
            len(pieces.pre_tokenize_str(c + mark)) == 2 for c in "a0" for mark in string.punctuation)
        self.whole = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _words(self, text: bytes) -> list[bytes]:
        lower = text.lower()
        if not any(token in lower for token in self.whole):  # such tokens are found before the text is parted
            if self.ignores_case and b"\xcc" not in text:  # the first byte of accents that could join a letter
                text = lower
            if self.parts_marks:
                text = self.MARK.sub(b" ", text)
        return text.split()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [self._words(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        if new:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                new = list(set().union(*split))
            found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, found))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python process; later tasks go on with the words it knows."""
    return WordEncoder(tokenizer_file)


def token_blocks(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize in ascending id order into blocks ``(part, block, doc_ids, doc_sizes, ids)``."""
    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "body")
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, block = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        names: list = []
        sizes: list[int] = []
        ids: list[bytes] = []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([names], pa.list_(pa.int64())),
                pa.array([sizes], pa.list_(pa.int64())),
                pa.array([np.frombuffer(b"".join(ids), "<u4").astype("<u2" if small else "<u4").tobytes()], pa.binary()),
            ], ["part", "block", "doc_ids", "doc_sizes", "ids"])

        small = encoder.tokenizer.get_vocab_size() <= 1 << 16
        for batch in batches:
            bodies = batch.column(1).cast(pa.binary())
            for low, high in slices(text_bytes(bodies)[1], SLICE_BYTES):
                texts = [body or b"" for body in bodies.slice(low, high - low).to_pylist()]
                for name, coded in zip(batch.column(0).slice(low, high - low).to_pylist(), encoder.encode(texts)):
                    ids.append(coded + end)
                    names.append(name)
                    sizes.append(len(ids[-1]) // 4)
                    if sizes[-1] >= BLOCK_IDS or len(sizes) % 64 == 0 and sum(sizes) >= BLOCK_IDS:
                        yield packed()
                        names, sizes, ids, block = [], [], [], block + 1
        if names:
            yield packed()

    return ordered.mapInArrow(
        run, "part int, block int, doc_ids array<bigint>, doc_sizes array<bigint>, ids binary")


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each symbol, ``most`` bits or less (package-merge; 0: not used)."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    levels, row = [], leaves
    packed = np.zeros(len(leaves), bool)
    for _ in range(most):
        levels.append(packed)
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        row, packed = both[order], order >= len(leaves)
    taken = 2 * len(leaves) - 2
    for packed in levels[::-1]:
        packages = int(packed[:taken].sum())
        lengths[used[:taken - packages]] += 1
        taken = 2 * packages
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    size = lengths[order].astype(np.int64)
    # Each code as a fraction of the whole range: the sum of the shares before it.
    share = 1 << (MAX_BITS - size)
    codes[order] = (np.cumsum(share) - share) >> (MAX_BITS - size)
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` one after another, and the bit offset of each checkpoint."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    shifted = codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
    word = at >> 5
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    sums = np.bitwise_or.reduceat(shifted, first)
    out = np.zeros(int(word[-1]) + 3, np.uint32)
    out[word[first]] |= (sums >> np.uint64(32)).astype(np.uint32)
    out[word[first] + 1] |= sums.astype(np.uint32)
    return out.astype(">u4").tobytes(), at[::CHECKPOINT]


def unpack(bits: bytes, offsets: np.ndarray, n: int, lengths: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block; all stretches between checkpoints advance together."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    share = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    symbol = np.zeros(1 << MAX_BITS, np.uint32)
    symbol[:share.sum()] = np.repeat(order, share)
    raw = np.frombuffer(bits, np.uint8).astype(np.uint32)
    window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    at = np.array(offsets, np.int64)
    last = len(window) - 1
    out = np.empty((CHECKPOINT, len(at)), np.uint32)
    for step in range(min(CHECKPOINT, n)):
        found = symbol[(window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)]
        out[step] = found
        at += lengths[found]
    return out.T.ravel()[:n] if n >= CHECKPOINT else out[:n, 0]


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Tokenize ``docs`` and write them to ``folder`` in the format described above.

    Each document's ids end with ``END_ID``; null and empty texts have only that.
    Documents are in ascending order of id, nulls first; rows of one id by text.
    """
    spark = docs.sparkSession
    blocks, _ = stored(token_blocks(docs, tokenizer_file, doc_id, text))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids, sizes in zip(batch.column(0), batch.column(1)):
                found = np.bincount(_ids(ids.as_py(), sum(sizes.as_py())))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    # One row for each id of the vocabulary comes to the driver.
    counts = blocks.select("ids", "doc_sizes").mapInArrow(count, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).toPandas()
    n = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    n[counts["id"]] = counts["n"]
    lengths = code_lengths(n)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(i, int(x)) for i, x in enumerate(lengths)], "id int, bits int").coalesce(
        1).write.parquet(f"{folder}/lengths.parquet")

    # Ids before each block: first of all parts before its own, then within the part.
    sizes = blocks.select("part", "block", F.aggregate("doc_sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(  # one row for each partition
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    firsts = join_side_table(sizes, parts, ["part"], "inner").select("part", "block", (F.col("before") + F.sum("n").over(
        Window.partitionBy("part").orderBy("block")) - F.col("n")).alias("first_id"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = _ids(one["ids"][0].as_py(), sum(one["doc_sizes"][0].as_py()))
                bits, offsets = pack(ids, lengths, codes)
                yield pa.RecordBatch.from_arrays(
                    [*(one[c] for c in ("part", "block", "first_id", "doc_ids", "doc_sizes")),
                     pa.array([offsets], pa.list_(pa.int64())), pa.array([bits], pa.binary())],
                    ["part", "block", "first_id", "doc_ids", "doc_sizes", "offsets", "bits"])

    join_side_table(blocks, firsts, ["part", "block"], "inner").select(
        "part", "block", "first_id", "doc_ids", "doc_sizes", "ids").mapInArrow(
        encode, "part int, block int, first_id long, doc_ids array<bigint>, doc_sizes array<bigint>, "
                "offsets array<bigint>, bits binary").write.parquet(f"{folder}/blocks.parquet")


def _ids(data: bytes, n: int) -> np.ndarray:
    """Ids kept in two or four bytes each."""
    return np.frombuffer(data, "<u2" if len(data) == 2 * n else "<u4")


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read ``write_tokens``'s files: one row per document.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32
    (checksum of the ids as little-endian 32-bit numbers), and ids, if asked for.
    """
    # One row for each id of the vocabulary.
    lengths = spark.read.parquet(f"{folder}/lengths.parquet").orderBy("id").toPandas()["bits"].to_numpy(np.uint8)
    names = ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, doc_ids, sizes, offsets, bits in zip(*(c.to_pylist() for c in batch.columns)):
                ids = unpack(bits, np.array(offsets), sum(sizes), lengths).astype("<u4")
                end = np.cumsum(sizes)
                each = [ids[a:b] for a, b in zip(end - sizes, end)]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(first + end - sizes), pa.array(sizes, pa.int64()),
                           pa.array([zlib.crc32(x.tobytes()) for x in each], pa.int64())]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in each], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    return spark.read.parquet(f"{folder}/blocks.parquet").select(
        "first_id", "doc_ids", "doc_sizes", "offsets", "bits").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
