"""Ad-hoc SQL over the stored decoded tables.

``run_sql`` exposes the stored ``transactions`` and ``token_transfers`` tables as
session-scoped temporary views and runs caller-supplied SQL with positional ``?``
parameters. Parameters are bound by Spark as literals (never spliced into the text),
so a caller's value cannot change the statement, and Catalyst still pushes filters on
``block_number``/``block_bucket`` down to the Parquet scan and prunes partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerlens.sources.tables import TableStore

# The stored tables a caller's SQL may name.
QUERYABLE_TABLES = ("transactions", "token_transfers")

# Per block: transactions, and token transfers of at least ``?`` tokens with their volume.
# Each side is aggregated on block_number before the join, so the join sees one row per
# block per side whatever the block's size, and the two aggregates share one partitioning.
BLOCK_TOTALS_SQL = """
SELECT COALESCE(t.block_number, x.block_number) AS block_number,
       COALESCE(t.tx_count, 0) AS tx_count,
       COALESCE(x.transfer_count, 0) AS transfer_count,
       COALESCE(x.volume, CAST(0 AS DECIMAL(38, 6))) AS volume
FROM (SELECT block_number, COUNT(*) AS tx_count FROM transactions GROUP BY block_number) t
FULL OUTER JOIN (
    SELECT block_number, COUNT(*) AS transfer_count, SUM(amount) AS volume
    FROM token_transfers WHERE amount >= ? GROUP BY block_number) x
ON t.block_number = x.block_number
"""


def register_views(store: TableStore, prefix: str = "") -> dict[str, str]:
    """Register each queryable stored table as a temporary view; returns table -> view name."""
    names = {}
    for table in QUERYABLE_TABLES:
        view = f"{prefix}{table}"
        store.read(table).createOrReplaceTempView(view)
        names[table] = view
    return names


def run_sql(store: TableStore, query: str, params: Sequence | None = None) -> DataFrame:
    """Run ``query`` over the stored tables, binding ``params`` to its ``?`` markers in order."""
    register_views(store)
    if params:
        return store.spark.sql(query, args=list(params))
    return store.spark.sql(query)
