"""Live totals write few files, however many days a micro-batch covers."""

from pyspark.sql import functions as F

from ledgerlens.sources.tables import TableStore
from ledgerlens.streaming import aggregates as live

DAYS = 60


def landed_days(store):
    """Three transfers of one sender in each of 60 days, from the first of January."""
    blocks = store.spark.range(DAYS).select(
        F.col("id").alias("block_number"), F.lit("0xa").alias("block_hash"), F.lit("0xb").alias("parent_hash"),
        F.timestamp_seconds(F.lit(1704067200) + F.col("id") * 86400).alias("block_time"), F.lit(0).alias("tx_count"),
        F.lit(0).cast("long").alias("block_bucket"))
    transfers = blocks.select("block_number", F.explode(F.array(*map(F.lit, range(3)))).alias("log_index"), F.lit("0xc").alias("tx_hash"),
                              F.lit("USDT").alias("token_symbol"), F.lit("0xd").alias("from_address"), F.lit("0xe").alias("to_address"),
                              F.lit(20000).cast("decimal(38,6)").alias("amount"), "block_bucket")
    store.append_new(blocks, "blocks")
    store.append_new(transfers, "token_transfers")
    return blocks.select("block_number", "block_bucket")


def test_results_of_many_days_share_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    touched = landed_days(store)
    live.refresh_hourly_volume(store, touched)
    live.refresh_structuring(store, touched)
    for name in ("block_transfer_totals", "hourly_volume_live", "sender_block_band", "structuring_alerts"):
        assert store.read(name).count() == DAYS
        assert len(list(tmp_path.glob(f"{name}/**/*.parquet"))) == 2  # January and February


def test_running_totals_keep_few_partitions_of_state(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    store = TableStore(session, f"{tmp_path}/store")
    landed_days(store)
    live.start_sender_totals(store, f"{tmp_path}/checkpoint", {"availableNow": True}).awaitTermination()
    assert [row.total_transfers for row in store.read("sender_totals_live").collect()] == [3 * DAYS]
    assert len([part for part in (tmp_path / "checkpoint/state/0").iterdir() if part.name.isdigit()]) <= 8
    assert session.conf.get("spark.sql.shuffle.partitions") == "64"
