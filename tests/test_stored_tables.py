"""Commits of the stored tables: two writers at once, writers stopped midway, rewriting, streams."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import decode
from ledgerlens.plans import ingest, jobs
from ledgerlens.plans.chain import ChainData
from ledgerlens.schemas import RAW_LOG
from ledgerlens.sources.tables import TableStore

from .conftest import sf_dir
from .fixtures import MALFORMED_LOGS, raw_logs

KEYS = ["block_number", "log_index"]


class Stopped(Exception):
    """Stands for a writer that dies."""


def transfers(spark):
    return decode.decode_transfers(spark.createDataFrame(raw_logs(), RAW_LOG))


def keys(store):
    return sorted(tuple(r) for r in store.read("token_transfers").select(*KEYS).collect())


def stop_before_commit(*_):
    raise Stopped


def stop_after_commit(store, name, batch):
    if os.path.exists(store._staged(name, batch)):
        raise Stopped


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_two_ingestions_at_once_store_each_log_once(spark, scratch_dir, folder):
    data = ChainData(spark, sf_dir(folder))
    got = jobs.archive_backfill(spark, sf_dir(folder), scratch_dir)
    both = data.logs.unionByName(data.archive_logs)
    want = decode.decode_transfers(both)
    assert got.count() == want.count() == got.select(*KEYS).distinct().count()
    assert got.exceptAll(want).count() == 0
    rejects = TableStore(spark, scratch_dir).read("rejects")
    assert rejects.exceptAll(decode.transfer_rejects_from_parsed(decode.parse_transfers(both))).count() == 0
    before = TableStore(spark, scratch_dir).version("token_transfers")
    assert jobs.archive_backfill(spark, sf_dir(folder), scratch_dir).count() == want.count()
    assert TableStore(spark, scratch_dir).version("token_transfers") == before and rejects.count() > 0


def test_writers_of_the_same_rows_double_none(spark, scratch_dir):
    rows = transfers(spark).cache()
    with ThreadPoolExecutor(4) as writers:
        runs = [writers.submit(TableStore(spark, scratch_dir).append_new, part, "token_transfers")
                for part in (rows, rows.where("block_number > 100"), rows.where("block_number < 102"), rows)]
    assert [r.result() for r in runs] == [None] * 4
    assert keys(TableStore(spark, scratch_dir)) == sorted(tuple(r) for r in rows.select(*KEYS).collect())


@pytest.mark.parametrize("step, stop", [("_commit", stop_before_commit), ("_publish", stop_after_commit)])
@pytest.mark.parametrize("write", ["append_new", "merge"])
def test_a_stopped_writer_loses_and_doubles_nothing(spark, scratch_dir, monkeypatch, step, stop, write):
    rows = transfers(spark).cache()
    store = TableStore(spark, scratch_dir)
    store.append_new(rows.where("block_number <= 100"), "token_transfers")
    before = keys(store)
    changed = rows.selectExpr("*").withColumn("token_symbol", rows.token_symbol.substr(1, 3))
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, step, stop)
        with pytest.raises(Stopped):
            getattr(TableStore(spark, scratch_dir), write)(changed, "token_transfers")
    # Before the commit nothing is visible, after it everything.
    everything = sorted(tuple(r) for r in rows.select(*KEYS).collect())
    assert keys(TableStore(spark, scratch_dir)) == (before if step == "_commit" else everything)
    getattr(TableStore(spark, scratch_dir), write)(changed, "token_transfers")
    assert keys(TableStore(spark, scratch_dir)) == everything
    if write == "merge":
        assert store.read("token_transfers").where("token_symbol = 'USD'").count() == len(everything)


def test_streams_take_each_new_row_once_while_partitions_are_rewritten(spark, scratch_dir):
    rows, store = transfers(spark).cache(), TableStore(spark, f"{scratch_dir}/store")

    def read_on():
        query = (store.stream("token_transfers").writeStream.format("parquet").option("path", f"{scratch_dir}/out")
                 .option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        return sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").select(*KEYS).collect())

    for block in (99, 100):
        store.append_new(rows.where(f"block_number = {block}"), "token_transfers")
    assert read_on() == keys(store)
    store.compact("token_transfers")
    assert {len(batches) for batches in store.version("token_transfers").parts.values()} == {1}
    store.append_new(rows, "token_transfers")
    store.compact("token_transfers")
    assert read_on() == keys(store) == sorted(tuple(r) for r in rows.select(*KEYS).collect())


def test_rejects_without_a_number_are_stored_once(spark, scratch_dir):
    unnumbered = [dict(log, blockNumber="0xzz") for log in MALFORMED_LOGS]
    logs = spark.createDataFrame(unnumbered, RAW_LOG)
    for _ in range(2):
        ingest.ingest_logs(logs, TableStore(spark, scratch_dir), "append")
    assert TableStore(spark, scratch_dir).read("rejects").count() == len(unnumbered)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_a_batch_has_one_file_per_small_partition(spark, tmp_path, adaptive):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    store = TableStore(spark, str(tmp_path))
    totals = spark.range(0, 400, 1, 8).select(
        F.concat(F.lit("0x"), "id").alias("wallet_address"), F.lit(1).cast("long").alias("total_transfers"),
        F.lit(1).cast("decimal(38,6)").alias("total_usdt_sent"), (F.col("id") % 5).cast("int").alias("key_bucket"))
    store.append_new(totals, "sender_totals_live")
    store.merge(totals.withColumn("total_transfers", F.lit(2).cast("long")), "sender_totals_live")
    assert store.read("sender_totals_live").where("total_transfers = 2").distinct().count() == 400
    for kind in ("new", "rewritten"):
        assert len(list(tmp_path.glob(f"sender_totals_live/kind={kind}/*/*/*.parquet"))) == 5
