"""Physical plans: filters and column pruning reach the Parquet scan, labels are joined by
broadcast, landed re-deliveries are combined before the decoding shuffle, and no Python runs
outside the checksum job."""

import pytest

from ledgerlens.plans import jobs
from ledgerlens.sources.table_sql import run_sql
from ledgerlens.sources.tables import TableStore

from .fixtures import tx_hash, write_landing

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return write_landing(spark, str(tmp_path_factory.mktemp("plans")))


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_stored_table_filters_reach_the_scan(spark, landing, tmp_path, capsys):
    store_root = str(tmp_path / "store")
    jobs.ingest_transactions(spark, landing, store_root)
    df = run_sql(TableStore(spark, store_root),
                 "SELECT tx_hash FROM transactions WHERE block_bucket = ? AND block_number >= ?", [0, 101])
    text = plan(df, capsys)
    assert "PartitionFilters: [isnotnull(block_bucket" in text and "(block_bucket" in text
    assert "GreaterThanOrEqual(block_number,101)" in text
    assert "ReadSchema: struct<block_number:bigint,tx_hash:string>" in text
    assert sorted(r.tx_hash for r in df.collect()) == sorted([tx_hash("x3"), tx_hash("x4")])


def test_landed_scan_reads_only_needed_fields(spark, landing, capsys):
    text = plan(jobs.block_activity(spark, landing), capsys)
    assert "ReadSchema: struct<number:string,hash:string,transactions:array<struct<" in text
    assert "input:" not in text  # the calldata of transactions is never read


def test_gas_prices_are_decoded_without_recipients(spark, landing, capsys):
    fields = plan(jobs.average_gas_price(spark, landing), capsys).split("transactions:array<struct<")[1].split(">")[0]
    assert sorted(f.split(":")[0] for f in fields.split(",")) == ["from", "gasPrice", "hash", "value"]


def test_other_senders_leave_before_the_shuffle(spark, landing, capsys):
    text = plan(jobs.wallet_eth_history(spark, landing), capsys)
    assert text.index("filter(arrays_zip(") < text.rindex("Exchange\n") and "input:" not in text


def test_labels_are_broadcast(spark, landing, capsys):
    assert "BroadcastHashJoin" in plan(jobs.top_senders(spark, landing), capsys)


def test_copies_are_combined_before_the_decoding_shuffle(spark, landing, capsys):
    lines = plan(jobs.decoded_transactions(spark, landing), capsys).splitlines()
    tree = [ln for ln in lines if ln.lstrip(" :+-").split(" ")[0] in ("ObjectHashAggregate", "Exchange", "Scan")]
    # Read bottom-up: the scan, then a partial aggregate, then the first exchange.
    kinds = [ln.lstrip(" :+-").split(" ")[0] for ln in reversed(tree)]
    first_exchange = kinds.index("Exchange")
    assert "ObjectHashAggregate" in kinds[:first_exchange]


@pytest.mark.parametrize("job", [
    "overview_kpis", "block_activity", "top_senders", "top_gas_consumers", "wallet_token_history",
    "whale_feed", "trace_two_hop", "hourly_transfer_volume", "gas_volatility", "sender_amount_zscores",
    "wallet_risk_scores", "exchange_daily_netflow", "contract_deployments", "round_amount_transfers",
])
def test_no_python_outside_checksums(spark, landing, capsys, job):
    text = plan(getattr(jobs, job)(spark, landing), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_checksums_use_an_arrow_batched_udf(spark, landing, capsys):
    assert "ArrowEvalPython" in plan(jobs.address_checksums(spark, landing), capsys)
