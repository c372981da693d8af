"""Balanced shards through a fixed set of virtual slots.

Records are hashed into 4096 slots for good; only the map from slots to shards
changes.  Rebalancing edits that map by measured bytes per slot: it moves the
slot that best evens out the largest and the smallest shard, until no move
helps.  Every version of the map is kept, so a reader can tell which records
moved.  The map has one row per slot, whatever the number of records.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read
from ledgerlens.sources import sinks

SLOTS = 4096


def first_map(shards: int) -> np.ndarray:
    """Shard of each slot before anything is known about sizes."""
    return np.arange(SLOTS) % shards


def rebalanced(slot_shard: np.ndarray, slot_bytes: np.ndarray, shards: int) -> np.ndarray:
    """The map edited until no single move brings two shards closer; also for more or fewer shards."""
    slot_shard = np.where(slot_shard < shards, slot_shard, np.arange(SLOTS) % shards)
    total = np.bincount(slot_shard, slot_bytes, shards)
    while True:
        large, small = int(total.argmax()), int(total.argmin())
        gap = total[large] - total[small]
        slots = np.flatnonzero((slot_shard == large) & (slot_bytes > 0) & (slot_bytes < gap))
        if not len(slots):
            return slot_shard
        best = slots[np.abs(slot_bytes[slots] - gap / 2).argmin()]
        slot_shard[best] = small
        total[large] -= slot_bytes[best]
        total[small] += slot_bytes[best]


def write_map(spark: SparkSession, path: str, version: int, slot_shard: np.ndarray) -> None:
    """Adds one version of the map to the table at ``path``."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(slot_shard)]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """(virtual_slot, shard) of one version."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def shard_documents(docs: DataFrame, shards: int = 8, map_path: str | None = None) -> DataFrame:
    """Puts documents (doc_id, text) into ``shards`` shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes plus 1.  Returns doc_id, size,
    text_crc32, virtual_slot, shard and slot, the document's place in its
    shard, from 0 without gaps.  Null texts count as empty; a null doc_id is
    hashed like any other; repeated rows each take a place.  Versions 0 and 1
    of the slot map are written to ``map_path``, a new folder by default.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("virtual_slot"))
    measured = sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    slot_bytes, slot_rows = np.zeros(SLOTS), np.zeros(SLOTS, np.int64)
    slot_bytes[measured.virtual_slot] = measured.bytes
    slot_rows[measured.virtual_slot] = measured.rows
    path = map_path or sinks.run_folder(spark, "slot-map")
    write_map(spark, path, 0, first_map(shards))
    slot_shard = rebalanced(first_map(shards), slot_bytes, shards)
    write_map(spark, path, 1, slot_shard)
    before = np.zeros(SLOTS, np.int64)
    for shard in range(shards):
        own = np.flatnonzero(slot_shard == shard)
        before[own] = np.cumsum(slot_rows[own]) - slot_rows[own]
    places = spark.createDataFrame([(s, int(n)) for s, n in enumerate(before)], "virtual_slot int, before long")
    slot_map = F.broadcast(read_map(spark, path, 1).join(places, "virtual_slot"))  # one row for each of 4096 slots
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (sized.withColumn("place", F.row_number().over(order) - 1).join(slot_map, "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("before") + F.col("place")).alias("slot")))


def document_shards(spark, folder: str) -> DataFrame:
    """All ``documents`` in eight shards of nearly equal bytes."""
    return shard_documents(read(spark, folder, "documents")).select(
        F.col("doc_id").cast("long").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
