"""Training-data jobs over the ``documents`` and ``embeddings`` tables of a folder.

Each job applies one operator to its whole table and reduces the result to what can
be stored and compared: ids, counts, checksums and group ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from athlete_load.llm import (
    language, lines, mixing, passages, personal, phrases, pieces, quality, simhash, tokens, vectors)
from athlete_load.llm.storage import shared_folder
from athlete_load.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers, which every machine has under one path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per document that only repeat an earlier passage of 100 bytes or more."""
    found = passages.remove_passages(read_table(spark, tables_dir, "documents"), least=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_flags(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near-copies."""
    return simhash.simhash_groups(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as coded token files, and list what those files hold."""
    folder = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    tokens.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    return tokens.read_tokens(spark, folder, with_ids=False)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated to their sources' target weights, in random order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def vector_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among vectors with a cosine of 0.9 or more."""
    return vectors.vector_groups(read_table(spark, tables_dir, "embeddings"), similarity=0.9)


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per document that lie in runs of 35 words which stand elsewhere too."""
    found = phrases.remove_phrases(read_table(spark, tables_dir, "documents"), k=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document that a document with a smaller id holds too."""
    found = lines.remove_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~language.held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal.personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("base", _of_kind(i))).cast("long").alias(f"n_{k}") for i, k in enumerate(personal.KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def _of_kind(i: int):
    return lambda span: span["kind"] == i


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in personal.KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
