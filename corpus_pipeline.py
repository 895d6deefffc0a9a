"""From raw documents to token ids for training, in five stages.

Every stage takes the documents that its predecessor kept and returns documents with
the same columns; the last one adds token ids. ``run`` writes each stage's result to
the shared folder and reads it back, so a stage is never computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlete_load.llm import language, mixing, personal, pieces, simhash
from athlete_load.llm.jobs import tokenizer_file
from athlete_load.llm.storage import stored
from athlete_load.operators.joins import join_side_table
from athlete_load.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing labels."""
    model = language.fit_languages(docs.where(~language.held_out()))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies.

    Of repeated rows one stays. Documents without an id aren't removed.
    """
    groups, _ = stored(simhash.simhash_groups(docs))
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = join_side_table(docs, copies, ["doc_id"], "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if not repeated.isEmpty():
        once = join_side_table(kept, repeated, ["doc_id"], "left_semi").dropDuplicates(["doc_id"])
        kept = join_side_table(kept, repeated, ["doc_id"], "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents to their sources' target weights and shuffle them."""
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids."""
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).drop("decoded")


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("mixing", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs, _ = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
