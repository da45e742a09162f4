"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a target share of the corpus' words.  A source whose target
exceeds its size is taken whole as many times as fit (complete epochs); the
rest of the target is filled by Efraimidis-Spirakis sampling: every document
draws an exponential key divided by its quality weight, and the smallest keys
are taken until the budget is used up.

The prefix sum that finds the cut needs the documents of a source in key
order.  Keys are therefore cut into ranges of about ``rows_per_range``
documents; sums of ranges give each range its offset, and only the rows of one
range are ever sorted together.  A source holding most rows spreads over
many ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relayform.llm.text import staged, word_count

SEED = 20_261_102


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Words to take from each source: ``source, source_size, n_docs, source_no, target``.

    Sources in code-point order (null last) have the ``weights`` in turn and share
    all words.  No target exceeds ``max_epochs`` times its source's size; what is cut
    off goes to the others by weight.  With sources sorted by the level at which they
    reach that limit, the common level is the largest that any prefix of full
    sources leaves to the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    per = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("source_no", F.row_number().over(order))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("_limit", F.col("source_size").cast("double") * max_epochs)
    )
    everything = Window.partitionBy()
    full = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(full), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(full), F.lit(0.0))
    return (
        per.withColumn("_level", rest / weight_left)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_limit", F.col("_level") * F.col("_weight")))
        .drop("_weight", "_limit", "_level")
    )


def prose_weight(text: Column, size: Column) -> Column:
    """Quality weight of a text: 1 where its words average 3 to 12 characters, else 0.25."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.when(mean.between(3, 12), F.lit(1.0)).otherwise(F.lit(0.25))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    quality=prose_weight,
    rows_per_range: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, taken, epochs, source`` for every row,
    where ``taken`` is ``size * epochs``.  Null texts have size 0.  A null source is a
    source of its own.  The document at the cut is taken if at least half of it fits.
    The keys depend on ``doc_id`` and ``seed`` alone, so reruns agree, and rows repeating
    an id are taken or left together.  An empty table gives an empty result.
    """
    size = word_count(F.col("text"))
    sizes = staged(
        docs.select("doc_id", "source", "text", size.alias("size")).select(
            "doc_id", "source", "size", F.coalesce(quality(F.col("text"), F.col("size")), F.lit(0.25)).alias("weight")
        ),
        "document-sizes",
    )
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "_source")

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    ranges = F.ceil(F.col("n_docs") / rows_per_range)
    keyed = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_key", -F.log(uniform) / F.col("weight"))
        .withColumn("_range", F.least(F.floor((1 - F.exp(-F.col("_key"))) * ranges), ranges - 1))
    )
    before = Window.partitionBy("source_no").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("source_no", "_range").agg(F.sum("size").alias("_sum"))
        .select("source_no", "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy("source_no", "_range").orderBy("_key")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    budget = F.col("target") - whole * F.col("source_size")
    middle = F.col("_offset") + F.sum("size").over(inside) - F.col("size") / 2
    return (
        keyed.join(offsets, ["source_no", "_range"])
        .withColumn("epochs", F.least(whole + (middle <= budget).cast("int") * (budget > 0).cast("int"), F.lit(max_epochs)).cast("int"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"), "epochs", "source")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as :func:`mix_sources` takes it."""
    taken = (
        mix_sources(docs, **options)
        .filter("epochs > 0")
        .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"))
        .agg(F.max("epochs").alias("_epochs"))
    )
    rows = docs.select("doc_id", "source", F.struct("*").alias("_row"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(taken, same).select("_row", F.explode(F.sequence(F.lit(1), "_epochs"))).select("_row.*")
