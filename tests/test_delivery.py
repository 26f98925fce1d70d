"""Alerts reach a notifier that refuses, fails or is stopped; each is accepted once."""

from collections import Counter

import pytest

from ledgerlens.operators import decode
from ledgerlens.schemas import RAW_LOG
from ledgerlens.sources.tables import TableStore
from ledgerlens.streaming.delivery import deliver_open_alerts
from ledgerlens.streaming.ingest import process_log_batch, whale_alerts

from .fixtures import raw_logs


class Stopped(BaseException):
    """Stands for a session that ends in the middle of a delivery."""


def test_refused_alerts_are_offered_until_accepted(spark, scratch_dir):
    store, offered = TableStore(spark, scratch_dir), Counter()
    store.append_new(whale_alerts(decode.decode_transfers(spark.createDataFrame(raw_logs(), RAW_LOG))), "alerts")

    def notifier(alert):
        offered[alert.block_number, alert.log_index] += 1
        times = offered[alert.block_number, alert.log_index]
        if alert.block_number == 101 and times == 1:
            raise ConnectionError("made up for the test")
        return alert.log_index == 0 or times == 3

    assert [deliver_open_alerts(TableStore(spark, scratch_dir), notifier) for _ in range(4)] == [2, 1, 0, 0]
    assert offered == {(100, 0): 1, (100, 1): 3, (101, 0): 2}


def test_a_stopped_delivery_goes_on_with_the_next_alert(spark, scratch_dir):
    store, offered = TableStore(spark, scratch_dir), []
    store.append_new(whale_alerts(decode.decode_transfers(spark.createDataFrame(raw_logs(), RAW_LOG))), "alerts")

    def notifier(alert):
        if len(offered) == 2:
            raise Stopped
        offered.append((alert.block_number, alert.log_index))
        return True

    def lost(*_):
        raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("ledgerlens.streaming.delivery._settle", lambda store, accepted: accepted and lost())
        with pytest.raises(Stopped):
            deliver_open_alerts(store, notifier)
    assert offered == [(100, 0), (100, 1)]
    assert deliver_open_alerts(TableStore(spark, scratch_dir), lambda a: offered.append((a.block_number, a.log_index)) or True) == 0
    assert offered == [(100, 0), (100, 1), (101, 0)]


def test_a_log_landing_again_causes_no_further_call(spark, scratch_dir):
    store, offered = TableStore(spark, scratch_dir), []
    logs = spark.createDataFrame(raw_logs(), RAW_LOG)
    for _ in range(2):
        process_log_batch(store, logs, notifier=lambda alert: offered.append(alert.tx_hash) or True)
    assert len(offered) == len(set(offered)) == store.read("alerts").count() == 3
