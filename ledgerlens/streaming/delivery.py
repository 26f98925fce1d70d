"""Delivery of stored alerts to a notifier that may refuse them.

Alerts are stored before anyone hears of them. Whatever is stored and not yet accepted is open, and each
delivery offers every open alert once, one call per alert. An accepted alert is acknowledged before the
next one is offered, with an empty folder in a journal, and at the end of a delivery with a row in the
``deliveries`` table. A refusal, or an error in the notifier, leaves the alert open and the others
unaffected. Calls are made by the session's driver: tasks may run twice, and nobody wants alerts twice.

Only a crash between a notifier's answer and its acknowledgement can repeat an accepted call.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlens.operators.decode import block_bucket
from ledgerlens.sources.tables import TableStore

# Takes one alert, a row of the ``alerts`` table, and returns whether it accepts it.
Notifier = Callable[[Row], bool]

_log = logging.getLogger(__name__)


def _journal(store: TableStore):
    new_path = store.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = new_path(f"{store.root}/delivery_journal")
    fs = folder.getFileSystem(store.spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    return fs, lambda alert: new_path(folder, f"{alert[0]}-{alert[1]}"), fs.listStatus(folder)


def _settle(store: TableStore, accepted: list[tuple[int, int]]) -> None:
    """Record acknowledged alerts (block_number, log_index) in the ``deliveries`` table."""
    if accepted:
        rows = store.spark.createDataFrame(accepted, "block_number long, log_index int")
        store.append_new(rows.withColumn("block_bucket", block_bucket(F.col("block_number"))), "deliveries")


def open_alerts(store: TableStore) -> DataFrame:
    """Stored alerts that no notifier has accepted yet."""
    return store.read("alerts").join(store.read("deliveries"), ["block_number", "log_index"], "left_anti")


def deliver_open_alerts(store: TableStore, notifier: Notifier) -> int:
    """Offer every open alert to the notifier once, oldest first; returns how many stay open."""
    fs, entry, left_over = _journal(store)
    # Acknowledged by a delivery that stopped before its end.
    _settle(store, [tuple(map(int, file.getPath().getName().split("-"))) for file in left_over])
    accepted, refused = [], 0
    try:
        for alert in open_alerts(store).orderBy("block_number", "log_index").toLocalIterator():
            if _accepts(notifier, alert):
                accepted.append((alert.block_number, alert.log_index))
                fs.mkdirs(entry(accepted[-1]))  # on local disks in half the time of a file
            else:
                refused += 1
    finally:
        _settle(store, accepted)
    for alert in accepted:
        fs.delete(entry(alert), False)
    return refused


def _accepts(notifier: Notifier, alert: Row) -> bool:
    try:
        return bool(notifier(alert))
    except Exception:
        _log.warning("notifier failed for the alert of transaction %s", alert.tx_hash, exc_info=True)
        return False
