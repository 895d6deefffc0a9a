"""Mix text sources to target weights by repeating documents a Poisson number of times.

Every source gets a repetition rate: the share of text it should have in the
mixture over the share it has. Each document's number of copies is a Poisson
draw with that mean: a hash of its id is a uniform number, and the count is where
it falls in the source's cumulative distribution. A draw depends only on the
document, so it is the same in every run and on every cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from athlete_load.llm.storage import stored
from athlete_load.operators.joins import join_side_table

# Without given weights, a source's target weight is its text size to this power,
# so large sources shrink towards small ones without vanishing.
SIZE_EXPONENT = 0.7


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, scale: float = 1.0,
                 source: str = "source", text: str = "text") -> DataFrame:
    """Per source: its text bytes, target weight and mean number of copies.

    ``scale`` is the size of the mixture as a multiple of the input. With given
    ``weights``, sources without one are left out of the mixture (rate 0); a null
    source is a source of its own, with the weight under the key None.
    """
    sizes = docs.groupBy(F.col(source).alias("of_source")).agg(
        F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("n_bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n_bytes", F.lit(SIZE_EXPONENT)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(w)) for k, w in weights.items()], "given_source string, weight double")
        sizes = sizes.join(given, F.col("of_source").eqNullSafe(F.col("given_source")), "left").select(
            "of_source", "n_bytes", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    whole = sizes.agg(F.sum("n_bytes").alias("all_bytes"),
                      F.sum(F.when(F.col("n_bytes") > 0, F.col("weight"))).alias("all_weight"))
    return sizes.crossJoin(F.broadcast(whole)).select(  # the right side is one row
        "of_source", "n_bytes", "weight",
        F.when((F.col("n_bytes") > 0) & (F.col("all_weight") > 0),
               F.lit(scale) * F.col("weight") / F.col("all_weight") * F.col("all_bytes") / F.col("n_bytes"))
        .otherwise(0.0).alias("rate"))


def cumulative_counts(rates: DataFrame) -> DataFrame:
    """Per source in the mixture, the Poisson probabilities of at most 0, 1, 2 ... copies.

    They go far enough into the tail that the last one is 1 in double precision. Both
    sums run over the counts once, so a small source with a large weight costs no more
    than the copies that it gets.
    """
    up_to = Window.partitionBy("of_source").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    counts = rates.where("rate > 0").select("of_source", "rate", F.explode(F.sequence(
        F.lit(0), F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 24).cast("int"))).alias("n"))
    log_p = F.sum(F.when(F.col("n") == 0, -F.col("rate")).otherwise(F.ln(F.col("rate") / F.col("n")))).over(up_to)
    totals = counts.withColumn("p", F.exp(log_p)).withColumn("total", F.sum("p").over(up_to))
    return totals.groupBy("of_source").agg(
        F.sort_array(F.collect_list(F.struct("n", "total")))["total"].alias("cumulative"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, scale: float = 1.0,
                seed: int = 7, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Repeat each row of ``docs`` by its Poisson count and shuffle all copies.

    Returns the columns of ``docs``, in an order random across the whole result
    (by the hash of id and copy, over partitions and within them). Rows with one
    id, exact repeats included, get the same count. Null texts have no size and
    follow their source's rate; a source whose texts are all empty, and any
    source without weight, is left out. An empty table gives an empty result.
    """
    rates, _ = stored(source_rates(docs, weights, scale, source, text))
    table = cumulative_counts(rates)
    columns = docs.columns
    # The source key is hashed so that the join can name it apart from any input column.
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(source).isNull(), source).alias("source_key"))
    table = table.select(F.xxhash64(F.col("of_source").isNull(), "of_source").alias("source_key"), "cumulative")
    uniform = F.shiftrightunsigned(F.xxhash64(F.col(f"doc.{doc_id}"), F.lit(seed)), 11) / F.lit(float(2**53))
    counted = join_side_table(keyed, table, ["source_key"], "inner").select(
        "doc", F.size(F.filter("cumulative", lambda p: p <= uniform)).alias("copies"))
    copies = counted.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    order = F.xxhash64(F.col(f"doc.{doc_id}"), "copy", F.lit(seed + 1))
    shuffled = copies.withColumn("place", order).repartition("place").sortWithinPartitions("place")
    return shuffled.select(*[F.col("doc").getField(c).alias(c) for c in columns])
