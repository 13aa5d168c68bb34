"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are shuffled and queued, up to a number of epochs. A queued copy
finishes at the virtual time (words of its source up to and including it) / (weight of the
source). Sorting all copies by that time interleaves the sources in proportion to their
weights; a source that runs out leaves its share to the others. The mix is the sorted
queue up to the total budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.operators.joins import bounded_broadcast
from citysense.session import scratch_path
from citysense.sources.tables import load

WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"
# Rows per block of a source's shuffled queue, on average, and ranges of the global sort.
BLOCK_ROWS = 5_000
RANGES = 4_096


def source_targets(sizes: DataFrame, share: float, epochs: int, weights: tuple[int, ...]) -> DataFrame:
    """Per source: ``source_size``, ``_weight`` and ``target`` words. Sources take the weights
    in turn, by name with null last. A target stops at ``epochs`` times the source's size;
    the excess is shared out by weight. One row per source, so one task can hold them."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
                  .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))))
    # A source is exhausted by the time at which the sources together could deliver the
    # budget, if the words delivered until it runs out don't exceed the budget.
    full = F.col("source_size") * epochs
    everything = Window.partitionBy()
    sooner = Window.orderBy("runs_out").rangeBetween(Window.unboundedPreceding, 0)
    timed = per_source.withColumn("runs_out", full / F.col("_weight")).withColumn(
        "_budget", F.sum("source_size").over(everything) * share)
    delivered = F.sum(full).over(sooner) + F.col("runs_out") * (
        F.sum("_weight").over(everything) - F.sum("_weight").over(sooner))
    marked = timed.withColumn("capped", delivered <= F.col("_budget"))
    left = F.col("_budget") - F.sum(F.when(F.col("capped"), full).otherwise(0)).over(everything)
    sharing = F.sum(F.when(F.col("capped"), 0).otherwise(F.col("_weight"))).over(everything)
    target = F.when(F.col("capped"), full.cast("double")).otherwise(F.col("_weight") * left / sharing)
    return marked.select("source", "source_size", "_docs", "_weight", target.alias("target"), "_budget")


def _queued(sized: DataFrame, sources: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Places documents in their source's queue: ``through`` is the number of words up to and
    including the document. A source is summed in blocks, so no task has to sum all of it."""
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    rows = (sized.join(sources.withColumnRenamed("source", "_named"), same("source", "_named"), "left")
            .withColumn("_block", F.pmod(F.shiftright("_shuffled", 8), F.ceil(F.col("_docs") / BLOCK_ROWS))))
    if offsets is None:
        return rows
    within = (Window.partitionBy("source", "_block").orderBy("_shuffled", "doc_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.join(offsets, same("source", "_of") & (F.col("_block") == F.col("_number")), "left")
            .withColumn("_through", F.sum("size").over(within) + F.col("_before")))


def _last_finish(queued: DataFrame, epochs: int, pace: float, budget: float) -> float:
    """Virtual time at which the sorted queue has used up the budget.

    The sources deliver at a steady pace in virtual time, so equal spans of time are the
    ranges of the sort. Their sums show in which range the budget ends, and only that
    range has to be put in order."""
    copies = queued.select("size", "doc_id", "_shuffled", F.explode(F.array(*[
        (F.col("_through") + e * F.col("source_size")) / F.col("_weight") for e in range(epochs)])).alias("finish"))
    ranged = copies.withColumn("range", F.least(F.floor(F.col("finish") / pace * RANGES), F.lit(2 * RANGES)))
    used = 0
    for r in sorted(ranged.groupBy("range").agg(F.sum("size").alias("words")).collect(), key=lambda r: r["range"]):
        if used + r["words"] > budget:
            order = Window.orderBy("finish", "_shuffled", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
            last = (ranged.filter(F.col("range") == r["range"]).withColumn("used", F.sum("size").over(order) + used)
                    .filter(F.col("used") <= budget).agg(F.max("finish")).first()[0])
            return last if last is not None else r["range"] * pace / RANGES
        used += r["words"]
    return float("inf")


def mix(docs: DataFrame, share: float = 1.5, epochs: int = 2, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds to every document ``size`` (words), ``source_size``, ``target`` (words its source
    should give to a mix of ``share`` times all words) and ``copies``, how often the mix
    takes it: 0 to ``epochs``. Existing columns of these names are replaced.

    Documents are taken whole. Null texts and texts without words have size 0. Null sources
    form a source. Repeated rows count as documents of their own. The same rows always give
    the same mix; an empty table gives an empty one."""
    spark = docs.sparkSession
    sized = docs.drop("source_size", "target", "copies").withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_shuffled": F.xxhash64("doc_id", "text")})
    path = scratch_path(spark, "mix-sizes")
    sized.select("doc_id", "source", "size", "_shuffled").write.parquet(path)
    sizes = spark.read.parquet(path)
    path = scratch_path(spark, "mix-sources")
    source_targets(sizes, share, epochs, weights).coalesce(1).write.parquet(path)
    sources = bounded_broadcast(spark.read.parquet(path))
    totals = _queued(sizes, sources).groupBy("source", "_block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("_block")
    offsets = totals.select(F.col("source").alias("_of"), F.col("_block").alias("_number"),
                            (F.sum("words").over(earlier) - F.col("words")).alias("_before"))
    # Sources with words left all end at the same virtual time.
    pace, budget = sources.agg(F.max(F.col("target") / F.col("_weight")), F.max("_budget")).first()
    last = _last_finish(_queued(sizes, sources, offsets), epochs, pace, budget) if pace else float("inf")
    finished = lambda e: ((F.col("_through") + e * F.col("source_size")) / F.col("_weight") <= last).cast("int")
    mixed = _queued(sized, sources, offsets).withColumn("copies", sum((finished(e) for e in range(1, epochs)), finished(0)))
    return mixed.select(*docs.drop("size", "source_size", "target", "copies").columns, "size", "source_size", "target", "copies")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    mixed = mix(load(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """The mix itself: every document as many times as it is taken."""
    return mix(docs, share).filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
