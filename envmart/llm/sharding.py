"""Spread documents over shards of nearly equal bytes through a fixed set of slots.

Each record is hashed into one of some thousands of slots. Bytes are summed per slot,
and a small table, the slot map, says which shard holds each slot. To rebalance, only
that map is edited: shards give up slots beyond their fair share, and the lightest
shards receive them. Maps carry a version, so readers know which one placed a file.

Null ids and texts are hashed like values; equal rows share a slot. An empty table gives
a map whose slots hold nothing. Extra columns are kept; columns named like the added
ones (``virtual_slot``, ``shard``) are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envmart.llm.storage import stored, table

SHARDS = 24
#: Never changed for a stored corpus: it decides each record's slot.
SLOTS = 8192
#: Bytes that a record takes besides its text.
OVERHEAD = 8


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the slot that each record hashes to, as ``virtual_slot``."""
    return docs.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int"))


def slot_loads(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every slot, empty ones too, from ``virtual_slot`` and ``size``."""
    loads = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(loads, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def edit_slot_map(loads: DataFrame, shards: int = SHARDS, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``version``, ``virtual_slot``, ``shard``, ``bytes``, ``rows``.

    Without a previous map every slot is free. With one, a shard keeps its slots up to an
    even share of all bytes, heaviest first, and the others become free. Free slots go,
    heaviest first, each to the shard with the fewest bytes so far. The map has one row
    for each slot, a fixed number, and is folded as one array.
    """
    if previous is None:
        placed = loads.withColumns({"kept": F.lit(None).cast("int"), "version": F.lit(1)})
    else:
        share = F.sum("bytes").over(Window.partitionBy()) / shards
        held = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
        stays = (F.sum("bytes").over(held) <= share) & (F.col("shard") < shards)
        placed = (
            loads.join(previous.select("virtual_slot", "shard", "version"), "virtual_slot")
            .withColumn("share", share)
            .withColumn("kept", F.when(stays, F.col("shard")))
            .withColumn("version", F.col("version") + 1)
        )
    order = F.struct(F.col("kept").isNull().alias("free"), (-F.col("bytes")).alias("load"), "virtual_slot", "kept", "rows")
    one = placed.groupBy("version").agg(F.sort_array(F.collect_list(order)).alias("slots"))
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards")
    )

    def place(done, slot):
        lightest = (F.array_position(done["loads"], F.array_min(done["loads"])) - 1).cast("int")
        shard = F.coalesce(slot["kept"], lightest)
        return F.struct(
            F.transform(done["loads"], lambda load, k: load - F.when(k == shard, slot["load"]).otherwise(0)).alias("loads"),
            F.concat(done["shards"], F.array(shard)).alias("shards"),
        )

    return (
        one.withColumn("placed", F.aggregate("slots", start, place)["shards"])
        .select("version", F.explode(F.arrays_zip("slots", "placed")).alias("at"))
        .select(
            "version", "at.slots.virtual_slot", F.col("at.placed").alias("shard"),
            (-F.col("at.slots.load")).alias("bytes"), "at.slots.rows",
        )
    )


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the bytes of the text in UTF-8 and the record's overhead."""
    return docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD)


def slot_map(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """The first slot map of ``docs``, stored."""
    return stored(edit_slot_map(slot_loads(with_slots(sized(docs), slots), slots), shards), "slot_map")


def sharded(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``virtual_slot`` and ``shard``; the documents themselves are not shuffled."""
    docs = docs.drop("virtual_slot", "shard")
    where = slot_map(docs, shards, slots).select("virtual_slot", "shard")
    return with_slots(docs, slots).join(F.broadcast(where), "virtual_slot").select(*docs.columns, "virtual_slot", "shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document and its place there, counted slot by slot."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    where = slot_map(docs).select("virtual_slot", "shard", before.alias("before"))
    records = with_slots(sized(docs)).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "virtual_slot"
    )
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return records.join(F.broadcast(where), "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + place).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
