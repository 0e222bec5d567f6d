"""Turn a raw document table into a training corpus, one stage after another.

Each stage takes the session, the documents that its predecessor kept, and the folder
of the corpus tables. Its result is written to the shared folder and read back before the
next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envmart.llm.decontamination import with_leaks
from envmart.llm.language_id import identified, train
from envmart.llm.mixing import mixed
from envmart.llm.near_duplicates import deduplicated
from envmart.llm.sharding import sharded
from envmart.llm.storage import stored, table

#: Least share of a document's letters in scripts of known languages.
KNOWN_SHARE = 0.5


#: Columns that the stages read; all others only travel along.
READ = ["doc_id", "text", "source", "lang"]


def _beside(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` applied to ``docs``, whose columns come back as they were, also those named like one that the stage adds."""
    others = [c for c in docs.columns if c not in READ]
    packed = docs.select(*[c for c in READ if c in docs.columns], F.struct(F.lit(0).alias("_"), *others).alias("_others"))
    return stage(packed).select(*[F.col(f"_others.`{c}`").alias(c) if c in others else F.col(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters, and those with most letters in scripts of no known language."""
    model = train(docs)
    return _beside(docs, lambda rows: identified(rows, model).filter(F.col("known_share") >= KNOWN_SHARE))


def deduplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with at least 80 % common five-word shingles."""
    return _beside(docs, deduplicated)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = table(spark, root, "benchmark")
    return _beside(docs, lambda rows: with_leaks(rows, items).filter(F.size("leaks") == 0))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out each source to its target weight."""
    return _beside(docs, mixed)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return sharded(docs)


STAGES = [
    ("identify language", identify_language),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("mix sources", mix),
    ("shard", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Every stage in turn over the ``documents`` of ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, root)
