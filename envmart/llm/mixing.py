"""Mix sources to target weights by repeating and sampling whole documents.

Sizes are summed per source, weights turn them into targets, and target over size
is the source's repetition rate. Every document is then taken ``floor(rate)`` times,
and once more if a uniform number hashed from a seed and the document lies below
the rate's fraction. That last step needs no shuffle, so no source is too large.

Rows with null sources form a source of their own. Null and empty texts have size 0:
they are repeated like the rest of their source but add nothing to it. Equal rows
share their fate. An empty table gives an empty mix. Extra columns are kept; columns
named like those that ``with_takes`` adds are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envmart.llm.storage import stored, table

#: Weights given in turn to the sources in order of their names.
WEIGHTS = (1.0, 2.0, 3.0)
#: No source is repeated more often than this.
MOST_REPEATS = 3
#: Seeds tried for each source; the one whose draw lands nearest to the target is kept.
SEEDS = 24


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS
) -> DataFrame:
    """Size and target of every source, from rows of ``source`` and ``size``.

    The targets add up to the size of all sources. Each is in proportion to its weight
    unless that is over ``most`` times the source's size; such targets stop there, and
    the rest is shared among the others. Sources are few next to documents, so their
    table, one row each, is ordered in one task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.get(cycle, (place - 1) % len(weights)))
    # A source stops at its limit when the common share per weight exceeds this level.
    level = most * F.col("source_size") / F.col("weight")
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(
        F.sum(most * F.col("source_size")).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    share = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(
        by_level.rowsBetween(0, Window.unboundedFollowing)
    )
    shared = sources.withColumn("level", level).withColumn("share", share)
    common = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "share"))).over(everything)["share"]
    target = F.least(most * F.col("source_size").cast("double"), F.coalesce(common, F.lit(0.0)) * F.col("weight"))
    return shared.select("source", "source_size", target.alias("target"))


def _drawn(seed: Column, fraction: Column) -> Column:
    """Whether the copy with probability ``fraction`` is taken."""
    bits = F.shiftrightunsigned(F.xxhash64(seed, F.col("_key")), 11)
    return (bits * F.lit(2.0**-53) < fraction).cast("int")


def with_takes(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, seeds: int = SEEDS
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often each is taken."""
    docs = docs.drop("size", "source_size", "target", "copies")
    docs = docs.withColumns({"size": word_count(F.col("text")), "_key": F.xxhash64("doc_id", "text")})
    sizes = stored(docs.select("source", "size", "_key"), "sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = stored(
        source_targets(sizes, weights, most).select(
            F.col("source").alias("_source"), "source_size", "target",
            F.floor(rate).cast("int").alias("_whole"), (rate - F.floor(rate)).alias("_fraction"),
        ),
        "rates",
    )
    same = F.col("source").eqNullSafe(F.col("_source"))
    draws = (
        sizes.join(rates, same)
        .groupBy(*rates.columns)
        .agg(*[F.sum(F.col("size") * _drawn(F.lit(k), F.col("_fraction"))).alias(f"draw{k}") for k in range(seeds)])
    )
    wanted = F.col("target") - F.col("_whole") * F.col("source_size")
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"draw{k}") - wanted), F.lit(k).alias("seed")) for k in range(seeds)
    ]))["seed"]
    seeded = stored(draws.select(*rates.columns, nearest.alias("_seed")), "seeds")
    copies = F.col("_whole") + _drawn(F.col("_seed"), F.col("_fraction"))
    return docs.join(seeded, same).withColumn("copies", copies).drop("_source", "_whole", "_fraction", "_seed", "_key")


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    taken = with_takes(docs, weights, most)
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def document_takes(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    taken = with_takes(table(spark, root, "documents").select("doc_id", "text", "source"))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
