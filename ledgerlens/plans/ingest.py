"""Batch ingestion of a landing into the stored tables.

Blocks and logs are decoded once each; valid rows and rejects are split from the same
parsed DataFrame (persisted for the two writes) and merged into the store on their keys,
so re-running over the same or an overlapping landing adds no rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import decode
from ledgerlens.plans import dashboard
from ledgerlens.plans.chain import ChainData
from ledgerlens.sources import responses
from ledgerlens.sources.tables import TableStore, new_store


def ingest_blocks(blocks: DataFrame, store: TableStore, mode: str = "merge") -> None:
    """Decode landed blocks into ``transactions`` and transaction ``rejects``."""
    parsed = decode.parse_transactions(blocks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write = store.merge if mode == "merge" else store.append_new
        write(decode.transactions_from_parsed(parsed), "transactions")
        write(decode.transaction_rejects_from_parsed(parsed).unionByName(decode.unreadable_rejects(blocks, "block")), "rejects")
    finally:
        parsed.unpersist()


def ingest_logs(logs: DataFrame, store: TableStore, mode: str = "merge", **token) -> None:
    """Decode landed logs into ``token_transfers`` and log ``rejects``."""
    parsed = decode.parse_transfers(logs, **token).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write = store.merge if mode == "merge" else store.append_new
        write(decode.transfers_from_parsed(parsed), "token_transfers")
        write(decode.transfer_rejects_from_parsed(parsed).unionByName(decode.unreadable_rejects(logs, "log")), "rejects")
    finally:
        parsed.unpersist()


def stored_transactions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest the landing's blocks into the store (idempotently) and return the stored table."""
    store = TableStore(spark, store_root or new_store(spark))
    ingest_blocks(ChainData(spark, data_dir).blocks, store)
    return store.read("transactions")


def stored_token_transfers(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest the landing's logs into the store (idempotently) and return the stored table."""
    store = TableStore(spark, store_root or new_store(spark))
    ingest_logs(ChainData(spark, data_dir).logs, store)
    return store.read("token_transfers")


def stored_rejects(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest blocks and logs into the store and return the rejects table (without its partition column)."""
    store = TableStore(spark, store_root or new_store(spark))
    d = ChainData(spark, data_dir)
    ingest_blocks(d.blocks, store)
    ingest_logs(d.logs, store)
    return store.read("rejects").drop("block_bucket")


def backfilled_token_transfers(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest recent and archived logs at the same time into one stored table and return it.

    Both ingestions commit on their own: either may be stopped and run again while the other goes on.
    """
    root, data = store_root or new_store(spark), ChainData(spark, data_dir)
    with ThreadPoolExecutor(2) as both:
        runs = [both.submit(ingest_logs, logs, TableStore(spark, root), "append") for logs in (data.logs, data.archive_logs)]
    for run in runs:
        run.result()
    return TableStore(spark, root).read("token_transfers")


def ingested_responses(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest raw node responses into the store; per requested block, what was stored and what failed."""
    store = TableStore(spark, store_root or new_store(spark))
    judged = responses.judged_responses(ChainData(spark, data_dir).landed("rpc_responses")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest_blocks(responses.blocks_of(judged), store)
        ingest_logs(responses.logs_of(judged), store)
        store.append_new(responses.response_rejects(judged), "rejects")
    finally:
        judged.unpersist()
    usable = F.col("defect").isNull()
    requests = judged.drop("body").where("block_number IS NOT NULL").groupBy("block_number").agg(
        F.max(usable & (F.col("method") == responses.BLOCK_METHOD)).alias("block_stored"),
        F.max(usable & (F.col("method") == responses.LOGS_METHOD)).alias("logs_stored"),
        F.count_if(~usable).alias("failed_responses"))
    saved = store.read("transactions").groupBy("block_number").agg(F.count(F.lit(1)).alias("tx_saved"))
    moved = store.read("token_transfers").groupBy("block_number").agg(
        F.count(F.lit(1)).alias("transfers_saved"), F.sum("amount").cast("decimal(38,6)").alias("transfer_volume"))
    return (requests.join(saved, "block_number", "left").join(moved, "block_number", "left")
            .fillna(0, ["tx_saved", "transfers_saved"])
            .select("block_number", "block_stored", "logs_stored", "tx_saved", "transfers_saved",
                    F.coalesce("transfer_volume", F.lit(0).cast("decimal(38,6)")).alias("transfer_volume"), "failed_responses"))


def refreshed_dashboard(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest the landing once, write every dashboard view from the stored tables and list their figures."""
    store, data = TableStore(spark, store_root or new_store(spark)), ChainData(spark, data_dir)
    ingest_blocks(data.blocks, store)
    ingest_logs(data.logs, store)
    dashboard.refresh_views(store, data.registry)
    return dashboard.view_entries(store)
