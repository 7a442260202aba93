"""Mix sources to target weights by repeating and thinning their documents.

Sizes are summed per source, targets follow from the sources' weights, and the
repetition rate of a source is its target over its size. Each document is then
emitted floor(rate) times, plus one more copy with the probability of the
remaining fraction, drawn from a hash of its id: reruns agree, and no copy needs
to know of any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.llm.text import running_totals, uniform, word_count
from hexlane.session import stage


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weigh sources by repeating ``cycle`` over them in code point order, null last."""
    ranked = running_totals(sources.withColumn("_null", F.col("source").isNull()), ["_null", "source"], [])
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select("source", "source_size", F.element_at(weights, (F.col("row_no") % len(cycle) + 1).cast("int")).alias("weight"))


def share_targets(sources: DataFrame, max_rate: float) -> DataFrame:
    """Share the total size out by weight, no target above ``max_rate`` times its source's size.

    What a capped source can't take goes to the others by weight until none is above
    its cap. In order of cap over weight the capped sources come first, so each
    source is judged by the level that would hold if exactly those before it were
    capped; running sums give all levels at once. ``sources`` has source,
    source_size and weight; a weight of 0 gets the target 0.
    """
    held = stage(sources.withColumns({
        "cap": F.col("source_size") * F.lit(float(max_rate)),
        "weight": F.col("weight").cast("double"),
        "_flat": F.col("weight") <= 0,
        "_ratio": F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_rate)) / F.col("weight")),
        "_null": F.col("source").isNull(),
    }), "sources")
    total = held.agg(F.sum("source_size").alias("_size"), F.sum("weight").alias("_weight"))
    ranked = running_totals(held, ["_flat", "_ratio", "_null", "source"], ["cap", "weight"])
    level = F.try_divide(F.col("_size") - F.col("cap_before"), F.col("_weight") - F.col("weight_before"))
    judged = stage(ranked.crossJoin(F.broadcast(total)).withColumn("_capped", ~F.col("_flat") & (level >= F.col("_ratio"))), "judged")
    free = judged.agg(
        (F.max("_size") - F.coalesce(F.sum(F.when(F.col("_capped"), F.col("cap"))), F.lit(0.0))).alias("_left"),
        F.sum(F.when(~F.col("_capped"), F.col("weight"))).alias("_free"),
    )
    shared = F.least("cap", F.coalesce(F.try_divide(F.col("weight") * F.col("_left"), F.col("_free")), F.lit(0.0)))
    return judged.crossJoin(F.broadcast(free)).select(
        "source", "source_size", F.when(F.col("_capped"), F.col("cap")).otherwise(shared).alias("target"))


def copy_counts(docs: DataFrame, cycle: tuple[float, ...], max_rate: float = 3.0, seed: int = 42, size: Column | None = None) -> DataFrame:
    """Add size, source_size, target and copies (how often the mix takes it) to every document.

    ``size`` is the measure to balance, words of ``text`` by default. A null or empty
    text has size 0; a source of size 0 gets no copies; a null source is a source of
    its own. Rows that share a doc_id share the draw. Columns of ``docs`` with the
    names of added ones are replaced; all others are kept.
    """
    measured = docs.withColumn("size", (word_count(F.col("text")) if size is None else size).cast("long"))
    sizes = stage(measured.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = stage(share_targets(cycled_weights(sizes, cycle), max_rate), "targets")
    # one row a source: Spark broadcasts it where it is small, and splits a hot source's join where it isn't
    targets = targets.withColumnRenamed("source", "_source")
    plain = measured.drop("source_size", "target", "copies")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0))
    extra = uniform(seed, F.col("doc_id")) < rate - F.floor(rate)
    return plain.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "copies", F.floor(rate).cast("int") + extra.cast("int"))


def mix_sources(docs: DataFrame, cycle: tuple[float, ...], max_rate: float = 3.0, seed: int = 42) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``."""
    packed = docs.select("doc_id", "source", word_count(F.col("text")).alias("_words"), F.struct("*").alias("_row"))
    counted = copy_counts(packed, cycle, max_rate, seed, F.col("_words")).where("copies > 0")
    return counted.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
