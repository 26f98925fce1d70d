"""Hand-worked results on the A..E landing of tests/fixtures.py."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.constants import MISSING_ADDRESS_LABEL as SENTINEL
from ledgerlens.operators.labels import EntityRegistry
from ledgerlens.plans import jobs

from .fixtures import ADDR, MALFORMED_LOGS, raw_logs, write_landing

A, B, C, D, E = (ADDR[k] for k in "abcde")


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return write_landing(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_decoded_tables(spark, landing):
    tx = rows(jobs.decoded_transactions(spark, landing).orderBy("block_number", "tx_index"))
    assert [(r[0], r[1]) for r in tx] == [(100, 0), (100, 1), (101, 0), (102, 0)]
    assert tx[0][2:7] == (  # x1: hashes and addresses lower-cased, exact decimals
        "0x" + "x1".encode().hex().rjust(64, "0"), A, B, Decimal("1.5"), Decimal("20"))
    assert tx[1][4] is None                        # contract creation
    assert tx[2][5] == Decimal("20")               # value above 2^64 wei
    assert tx[3][5] == Decimal("1E-18")            # one wei
    assert tx[3][6] == Decimal("10.5")
    tr = rows(jobs.decoded_token_transfers(spark, landing).orderBy("block_number", "log_index"))
    assert [(r[0], r[1], r[4], r[5], r[6]) for r in tr] == [
        (99, 0, B, A, Decimal("49999.999999")), (100, 0, A, B, Decimal("120000")),
        (100, 1, A, C, Decimal("50000")), (101, 0, B, D, Decimal("70000")),
        (102, 0, A, A, Decimal("10")), (102, 1, D, E, Decimal("0"))]
    assert {r[3] for r in tr} == {"USDT"}
    assert {r[7] for r in tr} == {0}


def test_overview_and_summary(spark, landing):
    kpi = jobs.overview_kpis(spark, landing).first()
    assert (kpi.tx_count, kpi.transfer_count, kpi.volume, kpi.whale_count) == (4, 6, Decimal("290009.999999"), 3)
    assert (kpi.tx_count_text, kpi.volume_text, kpi.whale_count_text) == ("4", "$290,010.00", "3")
    s = jobs.summary_report(spark, landing).first()
    assert (s.transfer_count, s.total_volume, s.total_volume_text) == (6, Decimal("290010.00"), "$290,010.00")


def test_block_activity(spark, landing):
    assert rows(jobs.block_activity(spark, landing)) == [(102, 1, 10.5), (101, 1, 90.0), (100, 2, 30.0)]


def test_top_senders_and_gas(spark, landing):
    assert rows(jobs.top_senders(spark, landing)) == [
        (A, 3, Decimal("170010"), 56670.0, "Alpha"),
        (B, 2, Decimal("119999.999999"), 59999.9999995, "Bravo"),
        (D, 1, Decimal("0"), 0.0, D)]
    assert rows(jobs.top_gas_consumers(spark, landing)) == [
        (C, 1, 90.0, Decimal("90"), C), (A, 2, 30.0, Decimal("40"), "Alpha"), (B, 1, 10.5, Decimal("10.5"), "Bravo")]
    assert rows(jobs.top_senders_report(spark, landing))[1] == ("Bravo", 2, "$120,000.00", "$60,000.00")
    assert rows(jobs.top_gas_report(spark, landing))[0] == (C, 1, "90.00 Gwei", "90.00 Gwei")


def test_wallet_views(spark, landing):
    assert rows(jobs.wallet_summary(spark, landing, wallet="  " + A.upper() + "\n")) == [("Alpha", 2, 4)]
    eth = rows(jobs.wallet_eth_history(spark, landing, wallet=A))
    assert [(r[0], r[2], r[5]) for r in eth] == [(100, B, "Bravo"), (100, None, SENTINEL)]
    tok = rows(jobs.wallet_token_history(spark, landing, wallet=A))
    assert [(r[0], r[2], r[3], r[4]) for r in tok] == [
        (102, A, A, Decimal("10")), (100, A, B, Decimal("120000")), (100, A, C, Decimal("50000")),
        (99, B, A, Decimal("49999.999999"))]
    assert rows(jobs.wallet_report(spark, landing, wallet=A))[1][4] == "$120,000.00"
    assert rows(jobs.wallet_summary(spark, landing, wallet=E)) == [(E, 0, 1)]


def test_whale_feed_and_largest(spark, landing):
    feed = rows(jobs.whale_feed(spark, landing))
    assert [(r[0], r[1]) for r in feed] == [(101, Decimal("70000")), (100, Decimal("120000")), (100, Decimal("50000"))]
    assert feed[1][5:] == ("Alpha", "Bravo")
    largest = rows(jobs.largest_transfers(spark, landing))
    assert [r[4] for r in largest] == [Decimal("120000.00"), Decimal("70000.00"), Decimal("50000.00"),
                                       Decimal("50000.00"), Decimal("10.00")]
    assert [r[0] for r in largest] == [100, 101, 100, 99, 102]


def test_ingest_summary(spark, landing):
    got = sorted(rows(jobs.ingest_summary(spark, landing)))
    assert got == [(99, 0, 1), (100, 2, 2), (101, 1, 1), (102, 1, 2)]


def test_trace_two_hop(spark, landing):
    got = rows(jobs.trace_two_hop(spark, landing, source=A))
    assert [(r[1], r[2], r[3], r[4]) for r in got] == [
        (B, Decimal("120000"), D, Decimal("70000")),
        (B, Decimal("120000"), A, Decimal("49999.999999")),
        (C, Decimal("50000"), None, None),
        (A, Decimal("10"), B, Decimal("120000")),
        (A, Decimal("10"), C, Decimal("50000")),
        (A, Decimal("10"), A, Decimal("10"))]
    assert got[2][5:] == ("Alpha", C, SENTINEL)
    assert len(rows(jobs.trace_two_hop(spark, landing, source=A, limit=2))) == 2
    empty = jobs.trace_two_hop(spark, landing, source=C)
    assert empty.count() == 0 and len(empty.columns) == 8
    trail = rows(jobs.trail_report(spark, landing, source=D))
    assert trail == [(D, E, "—", SENTINEL, "—")]


def test_label_rule(spark, landing):
    registry = EntityRegistry(spark.read.parquet(f"{landing}/entity_registry.parquet"))
    probe = spark.createDataFrame([(None,), ("",), ("\t" + A + "\n",), ("  " + C,), (" ",), (A.upper(),)], "address string")
    got = rows(registry.with_label(probe, "address", "label"))
    assert sorted(got, key=lambda r: (r[0] is not None, r[0] or "")) == sorted([
        (None, SENTINEL), ("", SENTINEL), ("\t" + A + "\n", "Alpha"), ("  " + C, "  " + C), (" ", " "),
        (A.upper(), "Alpha")], key=lambda r: (r[0] is not None, r[0] or ""))


def test_malformed_logs_are_rejected_and_others_kept(spark, tmp_path):
    folder = write_landing(spark, str(tmp_path / "bad"), logs=raw_logs() + MALFORMED_LOGS)
    assert jobs.decoded_token_transfers(spark, folder).count() == 6
    rej = rows(jobs.ingest_rejects(spark, folder, store_root=str(tmp_path / "store")).orderBy("record_index"))
    assert [(r[0], r[1], r[2]) for r in rej] == [("log", 102, 32), ("log", 102, 33), ("log", 102, 34)]
    assert all(r[4] for r in rej)


def test_ingestion_is_idempotent(spark, landing, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.ingest_transactions(spark, landing, store_root=store).count()
    again = jobs.ingest_transactions(spark, landing, store_root=store)
    assert first == again.count() == 4
    parts = {p.name for p in (tmp_path / "store" / "transactions").rglob("block_bucket=*")}
    assert parts == {"block_bucket=0"}


def test_empty_landing(spark, tmp_path):
    folder = write_landing(spark, str(tmp_path / "empty"), blocks=[], logs=[])
    kpi = jobs.overview_kpis(spark, folder).first()
    assert tuple(kpi) == (0, 0, Decimal("0"), 0, "0", "0", "$0.00", "0")
    s = jobs.summary_report(spark, folder).first()
    assert (s.transfer_count, s.total_volume, s.total_volume_text) == (0, None, None)
    assert jobs.top_senders(spark, folder).count() == 0
    assert jobs.block_gaps(spark, folder).count() == 0


def test_hex_upper_case_landing_gives_same_rows(spark, landing, tmp_path):
    from .fixtures import raw_blocks
    upper = []
    for b in raw_blocks():
        txs = [{k: (v.upper().replace("0X", "0x") if isinstance(v, str) else v) for k, v in t.items()}
               for t in b["transactions"]]
        upper.append(dict(b, transactions=txs))
    folder = write_landing(spark, str(tmp_path / "upper"), blocks=upper)
    a = jobs.decoded_transactions(spark, landing)
    b = jobs.decoded_transactions(spark, folder)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_contract_deployments(spark, landing):
    assert rows(jobs.contract_deployments(spark, landing)) == [(A, 1, Decimal("0E-18"), 100, 100, "Alpha")]


def test_round_amount_transfers(spark, landing):
    # All four blocks fall in one hour: A sends 120000 and 50000 (round) and 10 (not round);
    # B has one round transfer only, and D's zero transfer is not round.
    got = rows(jobs.round_amount_transfers(spark, landing))
    assert [r[:1] + r[2:5] for r in got] == [(A, 3, 2, Decimal("170000"))]
    assert got[0][5] == pytest.approx(2 / 3)


def test_block_and_log_landed_many_times(spark, landing, tmp_path):
    # Block 100 and its first log re-delivered 300 times, every other copy in upper-case hex,
    # spread over several files: the decoded tables equal those of a single landing.
    from .fixtures import raw_blocks, raw_logs

    def shout(record):
        return {k: (v.upper().replace("0X", "0x") if isinstance(v, str) else v) for k, v in record.items()}

    hot_block = next(b for b in raw_blocks() if b["number"] == hex(100))
    hot_log = raw_logs()[0]
    blocks = raw_blocks() + [hot_block if i % 2 else dict(shout(hot_block), transactions=[
        shout(t) for t in hot_block["transactions"]]) for i in range(300)]
    logs = raw_logs() + [hot_log if i % 2 else shout(hot_log) for i in range(300)]
    folder = write_landing(spark, str(tmp_path / "copies"), blocks=blocks, logs=logs)
    for decoded in (jobs.decoded_transactions, jobs.decoded_token_transfers):
        a, b = decoded(spark, landing), decoded(spark, folder)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert rows(jobs.block_activity(spark, folder)) == rows(jobs.block_activity(spark, landing))


def test_exchange_daily_netflow(spark, landing):
    # A (Alpha) is the one exchange: B sends it 49999.999999, it sends 120000 to B and 50000 to
    # C; its transfer to itself is between two exchange ends and is not counted.
    got = rows(jobs.exchange_daily_netflow(spark, landing))
    assert [r[1:] for r in got] == [
        ("Alpha", Decimal("49999.999999"), Decimal("170000"), Decimal("-120000.000001"), 1, 2)]
    assert str(got[0][0]) == "2023-11-14"
