"""Following funds through the token transfer graph.

``trace_two_hop`` pairs each transfer from a source with every transfer sent on by its
recipient. Written literally it would join the whole table to itself; instead the source's
transfers are cut to the first ``limit`` (each yields at least one path and they lead the
sort), only their recipients' transfers are kept (semi-join on at most ``limit`` keys),
and each recipient keeps its first ``limit`` onward transfers, so the final join has at
most limit * limit rows however busy an intermediary is.

``reachability`` is a breadth-first search over time-respecting paths (block numbers never
decrease). Per address it keeps the earliest block at which some path of at most k hops
arrives; an address can extend a path along a transfer no earlier than that block. Only
addresses whose arrival improved are expanded in the next round (semi-naive evaluation),
and each round's state is checkpointed to cut the lineage; the edge list itself is
checkpointed once, so rounds do not re-read the landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.labels import EntityRegistry
from ledgerlens.operators.ordering import top_k_per_group
from ledgerlens.operators.wallets import wallet_key

TRACE_COLUMNS = ["source_wallet", "hop_1_recipient", "hop_1_amount", "hop_2_recipient", "hop_2_amount",
                 "source_label", "hop_1_label", "hop_2_label"]


def trace_two_hop(transfers: DataFrame, registry: EntityRegistry, source: str,
                  limit: int | None = 20) -> DataFrame:
    """Two-hop downstream paths from ``source``: the first ``limit`` in order of hop-1 amount.

    Order: hop-1 amount descending, hop-1 block and log index ascending, hop-2 amount
    descending with NULLs (dead ends) last, hop-2 block and log index ascending.
    """
    key = wallet_key(source)
    hop1 = transfers.where(F.col("from_address") == F.lit(key)).select(
        F.col("from_address").alias("source_wallet"),
        F.col("to_address").alias("hop_1_recipient"),
        F.col("amount").alias("hop_1_amount"),
        F.col("block_number").alias("h1_block"),
        F.col("log_index").alias("h1_log"))
    if limit is not None:
        hop1 = hop1.orderBy(F.desc("hop_1_amount"), "h1_block", "h1_log").limit(limit)
    recipients = hop1.select(F.col("hop_1_recipient").alias("from_address")).distinct()
    recipients = F.broadcast(recipients) if limit is not None else recipients
    onward = transfers.join(recipients, "from_address", "left_semi")
    if limit is not None:
        onward = top_k_per_group(onward, ["from_address"],
                                 [F.desc("amount"), F.asc("block_number"), F.asc("log_index")],
                                 limit, salt_cols=["block_number", "log_index"])
    hop2 = onward.select(
        F.col("from_address").alias("h2_from"),
        F.col("to_address").alias("hop_2_recipient"),
        F.col("amount").alias("hop_2_amount"),
        F.col("block_number").alias("h2_block"),
        F.col("log_index").alias("h2_log"))
    # Every hop-1 row is kept; with a limit, both sides are bounded by it.
    paths = hop2.join(hop1, F.col("h2_from") == F.col("hop_1_recipient"), "right")
    order = [F.desc("hop_1_amount"), F.asc("h1_block"), F.asc("h1_log"),
             F.desc_nulls_last("hop_2_amount"), F.asc("h2_block"), F.asc("h2_log")]
    top = paths.orderBy(*order)
    if limit is not None:
        top = top.limit(limit)
    labelled = registry.with_label(top, "source_wallet", "source_label")
    labelled = registry.with_label(labelled, "hop_1_recipient", "hop_1_label")
    labelled = registry.with_label(labelled, "hop_2_recipient", "hop_2_label")
    return labelled.orderBy(*order).select(*TRACE_COLUMNS)


def reachability(transfers: DataFrame, source: str, max_hops: int = 6, checkpoint: bool = True) -> DataFrame:
    """Every address reachable from ``source`` along time-ordered transfers of at most ``max_hops`` hops.

    Columns: address, min_hops (fewest hops of any path), first_reach_block (smallest final
    block over all paths). The source itself is not listed.
    """
    key = wallet_key(source)
    edges = transfers.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"),
                             F.col("block_number").alias("blk"))
    if checkpoint:
        # Every round joins the edges again; materialise the three columns once instead of
        # scanning and decoding the landing in each round.
        edges = edges.checkpoint()
    first = (edges.where(F.col("src") == F.lit(key)).where(F.col("dst") != F.lit(key))
             .groupBy(F.col("dst").alias("address")).agg(F.min("blk").alias("reach")))
    reach = first.withColumn("min_hops", F.lit(1))
    if checkpoint:
        reach = reach.checkpoint()
    delta = reach.select("address", "reach")
    for hop in range(2, max_hops + 1):
        starts = delta.withColumnRenamed("address", "src")
        arrivals = (edges.join(starts, "src")
                    .where((F.col("blk") >= F.col("reach")) & (F.col("dst") != F.lit(key)))
                    .groupBy(F.col("dst").alias("address")).agg(F.min("blk").alias("new_reach")))
        merged = reach.join(arrivals, "address", "full_outer").select(
            "address",
            F.least("reach", "new_reach").alias("reach"),
            F.coalesce("min_hops", F.lit(hop)).alias("min_hops"),
            (F.col("reach").isNull() | (F.col("new_reach") < F.col("reach"))).alias("improved"))
        if checkpoint:
            merged = merged.checkpoint()
        reach = merged.drop("improved")
        delta = merged.where("improved").select("address", "reach")
        if delta.isEmpty():
            break
    return reach.select("address", F.col("min_hops").cast("int").alias("min_hops"),
                        F.col("reach").alias("first_reach_block"))
