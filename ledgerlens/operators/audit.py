"""Audits of the landing itself: re-deliveries, missing block ranges and hash-chain breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.hexcodec import hex_to_long
from ledgerlens.operators.ordering import sequence_index


def landing_duplicates(blocks: DataFrame, logs: DataFrame) -> DataFrame:
    """Blocks landed more than once, or with some log (block, log index) landed more than once."""
    block_copies = (blocks.select(hex_to_long(F.col("number")).alias("block_number"))
                    .groupBy("block_number").agg(F.count(F.lit(1)).alias("block_copies")))
    log_copies = (logs.select(hex_to_long(F.col("blockNumber")).alias("block_number"),
                              hex_to_long(F.col("logIndex")).alias("log_index"))
                  .groupBy("block_number", "log_index").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("block_number").agg(F.max("n").alias("max_log_copies")))
    both = block_copies.join(log_copies, "block_number", "full_outer").select(
        "block_number",
        F.coalesce("block_copies", F.lit(0).cast("bigint")).alias("block_copies"),
        F.coalesce("max_log_copies", F.lit(0).cast("bigint")).alias("max_log_copies"))
    return both.where((F.col("block_copies") > 1) | (F.col("max_log_copies") > 1))


def block_gaps(headers: DataFrame) -> DataFrame:
    """Maximal runs of block numbers, between the lowest and highest landed, that never landed."""
    numbered = sequence_index(headers.select("block_number"), "block_number")
    nxt = numbered.select((F.col("seq") - 1).alias("seq"), F.col("block_number").alias("next_block"))
    pairs = numbered.join(nxt, "seq")
    return (pairs.where(F.col("next_block") - F.col("block_number") > 1)
            .select((F.col("block_number") + 1).alias("gap_start"),
                    (F.col("next_block") - 1).alias("gap_end"),
                    (F.col("next_block") - F.col("block_number") - 1).alias("missing_blocks")))


def chain_continuity(blocks: DataFrame) -> DataFrame:
    """Landed blocks whose parent hash differs from the landed previous block's hash, or
    whose copies disagree on their own hash."""
    copies = blocks.select(hex_to_long(F.col("number")).alias("block_number"),
                           F.lower(F.col("hash")).alias("block_hash"),
                           F.lower(F.col("parentHash")).alias("parent_hash"))
    per_block = copies.groupBy("block_number").agg(
        F.min("block_hash").alias("block_hash"),
        F.count_distinct("block_hash").alias("hashes"),
        F.min("parent_hash").alias("parent_hash"))
    previous = per_block.select((F.col("block_number") + 1).alias("block_number"),
                                F.col("block_hash").alias("previous_hash"))
    joined = per_block.join(previous, "block_number", "left")
    broken = ((F.col("previous_hash").isNotNull() & (F.col("parent_hash") != F.col("previous_hash")))
              | (F.col("hashes") > 1))
    return joined.where(broken).select("block_number", "parent_hash", "previous_hash")
