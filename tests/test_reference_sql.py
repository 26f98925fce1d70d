"""Every job with a reference SQL definition returns the same rows as DuckDB, at sf0.01 and on odd data."""

import pytest

from ledgerlens.plans import jobs
from ledgerlens.plans.reference_sql import REFERENCE_JOBS, reference_sql

from .compare import assert_same_rows
from .conftest import sf_dir

# Results whose row order is part of the answer.
ORDERED = {
    "block_activity", "top_senders", "top_senders_report", "top_receivers", "top_gas_consumers",
    "top_gas_report", "largest_transfers", "wallet_eth_history", "whale_feed", "whale_report",
}
# Compared on these columns only (free-text columns left out).
KEY_COLUMNS = {"ingest_rejects": ["source", "block_number", "record_index", "tx_hash"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", REFERENCE_JOBS)
def test_job_matches_reference_sql(spark, job, folder):
    data_dir = sf_dir(folder)
    df = getattr(jobs, job)(spark, data_dir)
    assert_same_rows(df, reference_sql(job), data_dir, ordered=job in ORDERED, columns=KEY_COLUMNS.get(job))


def test_table_sql_binds_parameters(spark, scratch_dir):
    data_dir = sf_dir("odd")
    store = f"{scratch_dir}/store"
    everything = jobs.table_sql(spark, data_dir, store_root=store)
    big = jobs.table_sql(spark, data_dir, params=[50000], store_root=store)
    by_block = {r.block_number: r for r in everything.collect()}
    for r in big.collect():
        assert r.tx_count == by_block[r.block_number].tx_count
        assert r.transfer_count <= by_block[r.block_number].transfer_count
    # A parameter is bound as a value, so text in it cannot change the statement.
    hostile = jobs.table_sql(spark, data_dir, "SELECT COUNT(*) AS n FROM token_transfers WHERE tx_hash = ?",
                             ["x' OR '1'='1"], store_root=store)
    assert hostile.first().n == 0
