"""Continuous ingestion of landed blocks and logs with Structured Streaming.

Landed responses arrive as files in a landing folder; a file source tracks which files were
read in its checkpoint, so a restart resumes where the last committed micro-batch ended.
Each micro-batch is decoded with the batch decoders and written with ``append_new``, which
skips keys already stored: a block or log landed again in a later micro-batch, or a
micro-batch replayed after a failure, adds nothing, and late landings are still written.

Per micro-batch of blocks: one copy of each new block number is chosen (blocks already
stored are dropped entirely), its transactions and rejects are appended, and its header is
appended to ``blocks`` last, as the marker that the block is complete.

Blocks and logs can also be polled from JSON-RPC endpoints (``start_rpc_ingestion``); their
micro-batches go through the same two functions.

Per micro-batch of logs: transfers and rejects are appended; whale alerts and the labelled
whale feed are derived from the same micro-batch and appended idempotently on their own
keys. Once everything is stored, open alerts are offered to a notifier, whose refusals and
errors never hold up the stream.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.constants import BLOCK_INTERVAL, WHALE_THRESHOLD
from ledgerlens.functions.formatting import explorer_url, usd_text
from ledgerlens.functions.hexcodec import hex_to_long
from ledgerlens.operators import decode
from ledgerlens.operators.labels import EntityRegistry
from ledgerlens.schemas import RAW_BLOCK, RAW_LOG, RAW_TRANSACTION
from ledgerlens.session import require_checkpoint_dir
from ledgerlens.sources.landed import landed_schema
from ledgerlens.sources.rpc import rpc_reader
from ledgerlens.sources.tables import TableStore
from ledgerlens.streaming.delivery import Notifier, deliver_open_alerts

LIVE_TRIGGER = {"processingTime": BLOCK_INTERVAL}

# Micro-batches hold every field that a stream reads, so it reads only those that are decoded. The call data
# left out is half of a block.
INGESTED_BLOCK = T.StructType([
    T.StructField(f.name, T.ArrayType(T.StructType([t for t in RAW_TRANSACTION if t.name in decode.TRANSACTION_FIELDS])))
    if f.name == "transactions" else f for f in RAW_BLOCK])


def landed_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``path`` as a stream, with a fixed schema."""
    reader = spark.readStream.schema(landed_schema(schema, fmt)).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(path)


def block_headers_of(batch: DataFrame) -> DataFrame:
    """One header per block number of a micro-batch: the copy with the smallest hash."""
    headers = batch.select(
        hex_to_long(F.col("number")).alias("block_number"),
        F.lower(F.col("hash")).alias("block_hash"),
        F.lower(F.col("parentHash")).alias("parent_hash"),
        F.timestamp_seconds(hex_to_long(F.col("timestamp"))).alias("block_time"),
        F.size("transactions").cast("int").alias("tx_count"))
    first = headers.groupBy("block_number").agg(F.min("block_hash").alias("block_hash"))
    return (headers.join(first, ["block_number", "block_hash"], "left_semi")
            .dropDuplicates(["block_number"])
            .withColumn("block_bucket", decode.block_bucket(F.col("block_number"))))


def process_block_batch(store: TableStore, batch: DataFrame) -> None:
    """Decode one micro-batch of landed blocks into the store (idempotent)."""
    store.append_new(decode.unreadable_rejects(batch, "block"), "rejects")
    headers = block_headers_of(batch).where("block_number IS NOT NULL AND block_hash IS NOT NULL")
    # Materialised (reliable checkpoint): recomputing after the writes below would see
    # these blocks as stored already.
    new_blocks = store.new_rows(headers, "blocks").checkpoint()
    if new_blocks.isEmpty():
        return
    chosen = new_blocks.select("block_number", "block_hash")
    parsed = decode.parse_transactions(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.append_new(decode.transactions_from_parsed(parsed, chosen), "transactions")
        store.append_new(decode.transaction_rejects_from_parsed(parsed, chosen), "rejects")
    finally:
        parsed.unpersist()
    store.append_new(new_blocks, "blocks")


def whale_alerts(transfers: DataFrame, threshold=WHALE_THRESHOLD) -> DataFrame:
    """Alert rows for transfers of at least the threshold: explorer link and a message."""
    url = explorer_url(F.col("tx_hash"))
    message = F.concat(
        F.lit("Whale transfer in block "), F.col("block_number").cast("string"), F.lit(": "),
        usd_text(F.col("amount")), F.lit(" USDT from "), F.col("from_address"),
        F.lit(" to "), F.col("to_address"), F.lit(" - "), url)
    return (transfers.where(F.col("amount") >= F.lit(threshold))
            .select("block_number", "log_index", "tx_hash", "from_address", "to_address", "amount",
                    url.alias("tx_url"), message.alias("message"), "block_bucket"))


def labelled_whales(transfers: DataFrame, registry: EntityRegistry, threshold=WHALE_THRESHOLD) -> DataFrame:
    """Whale transfers with both ends labelled (the live threat feed)."""
    whales = transfers.where(F.col("amount") >= F.lit(threshold))
    labelled = registry.with_label(registry.with_label(whales, "from_address", "from_entity"),
                                   "to_address", "to_entity")
    return labelled.select("block_number", "log_index", F.col("amount").alias("usdt_amount"), "from_address",
                           "to_address", "tx_hash", "from_entity", "to_entity", "block_bucket")


def process_log_batch(store: TableStore, batch: DataFrame, registry: EntityRegistry | None = None,
                      notifier: Notifier | None = None, threshold=WHALE_THRESHOLD) -> None:
    """Decode one micro-batch of landed logs into the store (idempotent on every table)."""
    parsed = decode.parse_transfers(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        transfers = decode.transfers_from_parsed(parsed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.append_new(transfers, "token_transfers")
            rejects = decode.transfer_rejects_from_parsed(parsed).unionByName(decode.unreadable_rejects(batch, "log"))
            store.append_new(rejects, "rejects")
            store.append_new(whale_alerts(transfers, threshold), "alerts")
            if registry is not None:
                store.append_new(labelled_whales(transfers, registry, threshold), "whale_feed")
        finally:
            transfers.unpersist()
    finally:
        parsed.unpersist()
    if notifier is not None:
        deliver_open_alerts(store, notifier)


def start_block_ingestion(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                          fmt: str = "parquet", trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting blocks landing in ``landing``; live, one micro-batch per block interval."""
    require_checkpoint_dir(spark)
    stream = landed_stream(spark, landing, INGESTED_BLOCK, fmt, max_files_per_trigger)
    return (stream.writeStream
            .foreachBatch(lambda df, _: process_block_batch(store, df))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or LIVE_TRIGGER))
            .start())


def start_log_ingestion(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                        registry: EntityRegistry | None = None,
                        notifier: Notifier | None = None,
                        fmt: str = "parquet", trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, threshold=WHALE_THRESHOLD) -> StreamingQuery:
    """Start ingesting logs landing in ``landing``: transfers, rejects, alerts and the whale feed."""
    require_checkpoint_dir(spark)
    stream = landed_stream(spark, landing, RAW_LOG, fmt, max_files_per_trigger)
    return (stream.writeStream
            .foreachBatch(lambda df, _: process_log_batch(store, df, registry, notifier, threshold))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or LIVE_TRIGGER))
            .start())


def start_rpc_ingestion(spark: SparkSession, endpoints: list[str], store: TableStore, checkpoint: str,
                        registry: EntityRegistry | None = None,
                        notifier: Notifier | None = None,
                        trigger: dict | None = None, threshold=WHALE_THRESHOLD,
                        **source_options) -> list[StreamingQuery]:
    """Poll ``endpoints`` (in fallback order) for new blocks and their Transfer logs and feed both
    into the store as landed files would be: blocks to ``transactions``, logs to ``token_transfers``,
    alerts and the whale feed. The RPC source must be registered (``sources.rpc.register_rpc_source``).
    Returns the block and log queries, each with its own checkpoint under ``checkpoint``."""
    require_checkpoint_dir(spark)
    blocks = rpc_reader(spark, "blocks", endpoints, stream=True, **source_options).load()
    logs = rpc_reader(spark, "logs", endpoints, stream=True, **source_options).load()
    return [
        (blocks.writeStream
         .foreachBatch(lambda df, _: process_block_batch(store, df))
         .option("checkpointLocation", f"{checkpoint}/rpc_blocks")
         .trigger(**(trigger or LIVE_TRIGGER))
         .start()),
        (logs.writeStream
         .foreachBatch(lambda df, _: process_log_batch(store, df, registry, notifier, threshold))
         .option("checkpointLocation", f"{checkpoint}/rpc_logs")
         .trigger(**(trigger or LIVE_TRIGGER))
         .start()),
    ]
