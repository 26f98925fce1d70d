"""Live aggregates over the stored tables, kept current by Structured Streaming.

The ingestion streams append each transaction, transfer and block header to the stored
tables exactly once, so these queries read those tables as file streams and need no
de-duplication of their own.

* Sender totals, block activity and the headline KPIs are native stateful aggregations
  in update mode; each micro-batch's updated groups replace their rows in a result table
  (``merge``), which makes a replayed micro-batch harmless.
* Hourly volume and structuring windows need each transfer's block time, and a block may
  land after its logs. Each micro-batch therefore takes the block numbers it touched (new
  transfers or new headers) and recomputes just those blocks, then just the hours they fall
  in, from the stored tables. Late data is picked up whenever it lands, nothing is dropped
  for lateness, and recomputation is idempotent. These results have few rows per day, so they
  are stored by month.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.constants import WHALE_THRESHOLD
from ledgerlens.operators.timeseries import STRUCTURING_FLOOR
from ledgerlens.sources.tables import TableStore
from ledgerlens.streaming.ingest import LIVE_TRIGGER

# Every micro-batch writes files of results per bucket and files of state per partition, and running totals are
# small. On file systems that start a process to set a file's permissions, many files also cost executors memory.
KEY_BUCKETS = 16
STATE_PARTITIONS = 8
_starting = threading.Lock()


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.foreachBatch(fn)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or LIVE_TRIGGER)).start())


def _start_totals(df: DataFrame, fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a query that keeps state, in at most ``STATE_PARTITIONS`` partitions; it takes over the session's settings as it starts."""
    conf, key = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    with _starting:
        before = conf.get(key)
        conf.set(key, min(int(before), STATE_PARTITIONS))
        try:
            return (df.writeStream.outputMode("update").foreachBatch(fn)
                    .option("checkpointLocation", checkpoint)
                    .trigger(**(trigger or LIVE_TRIGGER)).start())
        finally:
            conf.set(key, before)


def start_sender_totals(store: TableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running transfer count and total sent of every sender."""
    totals = (store.stream("token_transfers")
              .groupBy(F.col("from_address").alias("wallet_address"))
              .agg(F.count(F.lit(1)).alias("total_transfers"),
                   F.sum("amount").cast("decimal(38,6)").alias("total_usdt_sent")))

    def write(batch: DataFrame, _):
        store.merge(batch.withColumn("key_bucket", F.pmod(F.xxhash64("wallet_address"), F.lit(KEY_BUCKETS))
                                     .cast("int")), "sender_totals_live")

    return _start_totals(totals, write, checkpoint, trigger)


def start_block_activity(store: TableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Transaction count and mean gas price of every block, as blocks land."""
    per_block = (store.stream("transactions").groupBy("block_number")
                 .agg(F.count(F.lit(1)).alias("tx_count"),
                      F.sum("gas_price_gwei").cast("decimal(38,9)").alias("gas_sum")))

    def write(batch: DataFrame, _):
        rows = batch.select("block_number", "tx_count", "gas_sum",
                            (F.col("gas_sum").cast("double") / F.col("tx_count")).alias("avg_gas"),
                            F.floor(F.col("block_number") / 100000).cast("bigint").alias("block_bucket"))
        store.merge(rows, "block_activity_live")

    return _start_totals(per_block, write, checkpoint, trigger)


def start_overview_kpis(store: TableStore, checkpoint: str, trigger: dict | None = None,
                        threshold=WHALE_THRESHOLD) -> StreamingQuery:
    """Running transaction count, transfer count, token volume and whale count."""
    zero = F.lit(0).cast("decimal(38,6)")
    txs = store.stream("transactions").select(F.lit(1).alias("t"), F.lit(0).alias("n"), zero.alias("v"),
                                              F.lit(0).alias("w"))
    trs = store.stream("token_transfers").select(
        F.lit(0).alias("t"), F.lit(1).alias("n"), F.col("amount").alias("v"),
        F.when(F.col("amount") >= F.lit(threshold), 1).otherwise(0).alias("w"))
    totals = txs.unionByName(trs).groupBy().agg(
        F.sum("t").cast("bigint").alias("tx_count"), F.sum("n").cast("bigint").alias("transfer_count"),
        F.sum("v").cast("decimal(38,6)").alias("volume"), F.sum("w").cast("bigint").alias("whale_count"))

    def write(batch: DataFrame, _):
        store.merge(batch.withColumn("scope", F.lit("all")), "overview_live")

    return _start_totals(totals, write, checkpoint, trigger)


def _touched_blocks(store: TableStore) -> DataFrame:
    """Block numbers of newly stored transfers and newly stored headers."""
    return (store.stream("token_transfers").select("block_number", "block_bucket")
            .unionByName(store.stream("blocks").select("block_number", "block_bucket")))


def _blocks_of(store: TableStore, name: str, touched: DataFrame, buckets: list) -> DataFrame:
    return store.read(name).where(F.col("block_bucket").isin(buckets)).join(touched, "block_number", "left_semi")


def refresh_hourly_volume(store: TableStore, touched: DataFrame, threshold=WHALE_THRESHOLD) -> None:
    """Recompute the per-block totals of ``touched`` blocks, then the hours they fall in."""
    touched = touched.select("block_number", "block_bucket").distinct()
    buckets = [r[0] for r in touched.select("block_bucket").distinct().collect()]
    if not buckets:
        return
    per_block = _blocks_of(store, "token_transfers", touched, buckets).groupBy("block_number").agg(
        F.count(F.lit(1)).alias("transfer_count"), F.sum("amount").cast("decimal(38,6)").alias("volume"),
        F.count_if(F.col("amount") >= F.lit(threshold)).alias("whale_count"))
    hours = _blocks_of(store, "blocks", touched, buckets).select(
        "block_number", F.date_trunc("hour", "block_time").alias("hour_start"))
    rows = per_block.join(hours, "block_number").withColumn("month", F.trunc("hour_start", "month"))
    store.merge(rows, "block_transfer_totals")
    changed = rows.select("hour_start", "month").distinct()
    months = [r[0] for r in changed.select("month").distinct().collect()]
    if not months:
        return
    hourly = (store.read("block_transfer_totals").where(F.col("month").isin(months))
              .join(changed.select("hour_start"), "hour_start", "left_semi")
              .groupBy("hour_start", "month")
              .agg(F.sum("transfer_count").alias("transfer_count"),
                   F.sum("volume").cast("decimal(38,6)").alias("volume"),
                   F.sum("whale_count").alias("whale_count")))
    store.merge(hourly, "hourly_volume_live")


def refresh_structuring(store: TableStore, touched: DataFrame, threshold=WHALE_THRESHOLD,
                        floor=STRUCTURING_FLOOR, min_count: int = 3) -> None:
    """Recompute sub-threshold sender totals of ``touched`` blocks and bring the hourly candidates up to date."""
    touched = touched.select("block_number", "block_bucket").distinct()
    buckets = [r[0] for r in touched.select("block_bucket").distinct().collect()]
    if not buckets:
        return
    band = (_blocks_of(store, "token_transfers", touched, buckets)
            .where((F.col("amount") >= F.lit(floor)) & (F.col("amount") < F.lit(threshold)))
            .groupBy("block_number", "from_address")
            .agg(F.count(F.lit(1)).alias("transfer_count"), F.sum("amount").cast("decimal(38,6)").alias("total_amount")))
    hours = _blocks_of(store, "blocks", touched, buckets).select(
        "block_number", F.date_trunc("hour", "block_time").alias("hour_start"))
    rows = band.join(hours, "block_number").withColumn("month", F.trunc("hour_start", "month"))
    store.merge(rows, "sender_block_band")
    changed = rows.select("from_address", "hour_start", "month").distinct()
    months = [r[0] for r in changed.select("month").distinct().collect()]
    if not months:
        return
    windows = (store.read("sender_block_band").where(F.col("month").isin(months))
               .join(changed.select("from_address", "hour_start"), ["from_address", "hour_start"], "left_semi")
               .groupBy("from_address", F.col("hour_start").alias("window_start"), "month")
               .agg(F.sum("transfer_count").alias("transfer_count"),
                    F.sum("total_amount").cast("decimal(38,6)").alias("total_amount")))
    candidates = (windows.where((F.col("transfer_count") >= min_count) & (F.col("total_amount") >= F.lit(threshold)))
                  .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")))
    # Transfers that landed late change the totals of a window already reported.
    store.merge(candidates, "structuring_alerts")


def start_hourly_volume(store: TableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hourly transfer count, volume and whale count by block time, late landings included."""
    return _start(_touched_blocks(store), lambda df, _: refresh_hourly_volume(store, df), checkpoint, trigger)


def start_structuring_alerts(store: TableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Alerts for senders splitting the whale threshold into sub-threshold transfers within an hour."""
    return _start(_touched_blocks(store), lambda df, _: refresh_structuring(store, df), checkpoint, trigger)


def read_overview(spark: SparkSession, store: TableStore) -> DataFrame:
    """The live headline figures as one row (zeros before anything landed)."""
    live = store.read("overview_live")
    one = spark.range(1).select(F.lit("all").alias("scope"))
    return one.join(live, "scope", "left").select(
        F.coalesce("tx_count", F.lit(0).cast("bigint")).alias("tx_count"),
        F.coalesce("transfer_count", F.lit(0).cast("bigint")).alias("transfer_count"),
        F.coalesce("volume", F.lit(0).cast("decimal(38,6)")).alias("volume"),
        F.coalesce("whale_count", F.lit(0).cast("bigint")).alias("whale_count"))
