"""Named analytics jobs over a folder of landed chain tables.

Every job takes ``(spark, data_dir)`` plus optional parameters with the dashboard's
defaults, reads the landed tables, decodes them and returns a lazy DataFrame. Reading
the raw landing on every call keeps each job self-contained; a deployment that stores
the decoded tables runs the same operators over them instead (see ``ledgerlens.sources.tables``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.constants import EXCHANGE_HOT_WALLET, WHALE_THRESHOLD
from ledgerlens.operators import (
    audit, checksums, distribution, graph, layering, overview, rankings, reports, risk, settlement, timeseries, trace,
    wallets,
)
from ledgerlens.plans import ingest
from ledgerlens.plans.chain import ChainData
from ledgerlens.session import require_checkpoint_dir
from ledgerlens.sources import table_sql as table_sql_source
from ledgerlens.sources.tables import TableStore, new_store


# ---- decoded tables -------------------------------------------------------------------

def ingest_transactions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest the landing's blocks into the stored transactions table (partitioned by block_bucket,
    malformed rows to rejects, idempotent on re-runs) and return the stored table."""
    return ingest.stored_transactions(spark, data_dir, store_root)


def ingest_token_transfers(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest the landing's Transfer logs into the stored token_transfers table and return it."""
    return ingest.stored_token_transfers(spark, data_dir, store_root)


def ingest_rejects(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest blocks and logs and return every malformed record that was set aside, with a reason."""
    return ingest.stored_rejects(spark, data_dir, store_root)


def archive_backfill(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load archived Transfer logs into the stored token_transfers table while recent ones are being
    ingested into it, and return the table with the whole history."""
    return ingest.backfilled_token_transfers(spark, data_dir, store_root)


def ingest_rpc_responses(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest raw node responses, failed ones to rejects, and report per block what to fetch again."""
    return ingest.ingested_responses(spark, data_dir, store_root)


def dashboard_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest the landing, then write every dashboard view from the stored tables, for a reporting tool."""
    return ingest.refreshed_dashboard(spark, data_dir, store_root)


def table_sql(spark: SparkSession, data_dir: str, query: str = table_sql_source.BLOCK_TOTALS_SQL,
              params: Sequence | None = (0,), store_root: str | None = None) -> DataFrame:
    """Ingest the landing into the stored tables, then run caller SQL over ``transactions`` and
    ``token_transfers`` with ``params`` bound to its ``?`` markers (default: per-block totals)."""
    store = TableStore(spark, store_root or new_store(spark))
    d = ChainData(spark, data_dir)
    ingest.ingest_blocks(d.blocks, store)
    ingest.ingest_logs(d.logs, store)
    return table_sql_source.run_sql(store, query, params)


def decoded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions decoded from the landing, without storing them."""
    return ChainData(spark, data_dir).transactions


def decoded_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token transfers decoded from the landing, without storing them."""
    return ChainData(spark, data_dir).transfers


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed block: transactions and transfers saved, zeros included."""
    d = ChainData(spark, data_dir)
    return overview.ingest_summary(d.headers, d.prices, d.transfers)


# ---- overview -------------------------------------------------------------------------

def overview_kpis(spark: SparkSession, data_dir: str, threshold=WHALE_THRESHOLD) -> DataFrame:
    """Headline counts, token volume and whale count, as numbers and display text."""
    d = ChainData(spark, data_dir)
    return overview.overview_kpis(d.prices, d.transfers, threshold)


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The console summary: counts and token volume rounded to cents, with display text."""
    d = ChainData(spark, data_dir)
    return overview.summary_totals(d.prices, d.transfers)


def block_activity(spark: SparkSession, data_dir: str, n: int | None = 20) -> DataFrame:
    """Transaction count and mean gas price of the latest blocks that have transactions."""
    return overview.block_activity(ChainData(spark, data_dir).prices, n)


def average_gas_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean, minimum and maximum gas price over all transactions."""
    return overview.average_gas_price(ChainData(spark, data_dir).prices)


def active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active addresses across transactions and token transfers."""
    d = ChainData(spark, data_dir)
    return overview.active_wallets(d.transactions, d.transfers)


def active_wallets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct active addresses."""
    d = ChainData(spark, data_dir)
    return overview.active_wallets_approx(d.transactions, d.transfers)


def block_transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-block token activity: count, volume, largest transfer and distinct senders."""
    return overview.block_transfer_volume(ChainData(spark, data_dir).transfers)


# ---- rankings -------------------------------------------------------------------------

def top_senders(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """The top token senders by amount sent, labelled."""
    d = ChainData(spark, data_dir)
    return rankings.top_senders(d.transfers, d.registry, n)


def top_senders_report(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """The top-senders table with dollar texts."""
    return reports.top_senders_report(top_senders(spark, data_dir, n))


def top_receivers(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """The top token recipients by amount received, labelled."""
    d = ChainData(spark, data_dir)
    return rankings.top_receivers(d.transfers, d.registry, n)


def top_gas_consumers(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """The transaction senders paying the highest mean gas price, labelled."""
    d = ChainData(spark, data_dir)
    return rankings.top_gas_consumers(d.transactions, d.registry, n)


def top_gas_report(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """The top-gas table with Gwei texts."""
    return reports.top_gas_report(top_gas_consumers(spark, data_dir, n))


def largest_transfers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The largest token transfers, shown rounded to cents."""
    return rankings.largest_transfers(ChainData(spark, data_dir).transfers, n)


def top_senders_approx(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top senders with double-precision sums, for cheap whole-history boards."""
    return rankings.top_senders_approx(ChainData(spark, data_dir).transfers, n)


# ---- wallets and entities -------------------------------------------------------------

def wallet_summary(spark: SparkSession, data_dir: str, wallet: str = EXCHANGE_HOT_WALLET) -> DataFrame:
    """A wallet's label with its outbound transaction and token transfer counts."""
    d = ChainData(spark, data_dir)
    return wallets.wallet_summary(d.transactions_sent_by(wallet), d.transfers, d.registry, wallet)


def wallet_eth_history(spark: SparkSession, data_dir: str, wallet: str = EXCHANGE_HOT_WALLET) -> DataFrame:
    """Native transactions sent by a wallet, newest first, recipients labelled."""
    d = ChainData(spark, data_dir)
    return wallets.wallet_eth_history(d.transactions_sent_by(wallet), d.registry, wallet)


def wallet_token_history(spark: SparkSession, data_dir: str, wallet: str = EXCHANGE_HOT_WALLET) -> DataFrame:
    """Token transfers sent or received by a wallet, newest first, both ends labelled."""
    d = ChainData(spark, data_dir)
    return wallets.wallet_token_history(d.transfers, d.registry, wallet)


def wallet_report(spark: SparkSession, data_dir: str, wallet: str = EXCHANGE_HOT_WALLET) -> DataFrame:
    """A wallet's token history with the amount as a dollar text."""
    return reports.wallet_report(wallet_token_history(spark, data_dir, wallet))


def wallet_counterparties(spark: SparkSession, data_dir: str, wallet: str = EXCHANGE_HOT_WALLET) -> DataFrame:
    """Every counterparty of a wallet with amounts sent and received, labelled."""
    d = ChainData(spark, data_dir)
    return wallets.wallet_counterparties(d.transfers, d.registry, wallet)


def wallet_size_distribution(spark: SparkSession, data_dir: str, wallet: str = EXCHANGE_HOT_WALLET) -> DataFrame:
    """A wallet's sent and received transfer sizes per decade bucket."""
    return wallets.wallet_size_distribution(ChainData(spark, data_dir).transfers, wallet)


def wallet_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token inflow, outflow and net flow of every address."""
    return wallets.wallet_net_flow(ChainData(spark, data_dir).transfers)


def counterparty_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer graph as weighted (sender, recipient) edges."""
    return wallets.counterparty_flows(ChainData(spark, data_dir).transfers)


def contract_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deployer: contract-creating transactions, ether sent with them and block range, labelled."""
    d = ChainData(spark, data_dir)
    return wallets.contract_deployments(d.transactions, d.registry)


def address_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last block of every address, with its appearances."""
    d = ChainData(spark, data_dir)
    return wallets.address_first_last_seen(d.transactions, d.transfers)


def first_funder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first funder of every token recipient."""
    return wallets.first_funder(ChainData(spark, data_dir).transfers)


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address of the decoded tables with its entity label."""
    d = ChainData(spark, data_dir)
    return wallets.address_labels(d.transactions, d.transfers, d.registry)


def entity_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity profile of every registry entity, including entities never seen."""
    d = ChainData(spark, data_dir)
    return wallets.entity_activity(d.transactions, d.transfers, d.registry_table)


def entity_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token volume between entity categories."""
    d = ChainData(spark, data_dir)
    return wallets.entity_flow_matrix(d.transfers, d.registry)


def whale_feed(spark: SparkSession, data_dir: str, threshold=WHALE_THRESHOLD) -> DataFrame:
    """Every transfer of at least the whale threshold, newest first, both ends labelled."""
    d = ChainData(spark, data_dir)
    return wallets.whale_feed(d.transfers, d.registry, threshold)


def whale_report(spark: SparkSession, data_dir: str, threshold=WHALE_THRESHOLD) -> DataFrame:
    """The whale feed with dollar texts."""
    return reports.whale_report(whale_feed(spark, data_dir, threshold))


# ---- tracing and graph ----------------------------------------------------------------

def trace_two_hop(spark: SparkSession, data_dir: str, source: str = EXCHANGE_HOT_WALLET,
                  limit: int | None = 20) -> DataFrame:
    """Two-hop downstream paths from a source wallet, largest first hop first, three ends labelled."""
    d = ChainData(spark, data_dir)
    return trace.trace_two_hop(d.transfers, d.registry, source, limit)


def trace_two_hop_wide(spark: SparkSession, data_dir: str, source: str = EXCHANGE_HOT_WALLET,
                       limit: int | None = 2000) -> DataFrame:
    """The two-hop trace with room for dead ends and busy intermediaries (2,000 paths)."""
    return trace_two_hop(spark, data_dir, source, limit)


def trail_report(spark: SparkSession, data_dir: str, source: str = EXCHANGE_HOT_WALLET,
                 limit: int | None = 20) -> DataFrame:
    """The money-trail table: entity names and dollar texts, a dash for missing or zero amounts."""
    return reports.trail_report(trace_two_hop(spark, data_dir, source, limit))


def multi_hop_reachability(spark: SparkSession, data_dir: str, source: str = EXCHANGE_HOT_WALLET,
                           max_hops: int = 6) -> DataFrame:
    """Addresses reachable from a source along time-ordered transfers, with fewest hops and earliest arrival."""
    require_checkpoint_dir(spark)
    return trace.reachability(ChainData(spark, data_dir).transfers, source, max_hops)


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the transfer graph: cluster id (smallest address) and size."""
    require_checkpoint_dir(spark)
    return graph.wallet_clusters(ChainData(spark, data_dir).transfers)


# ---- layering -------------------------------------------------------------------------

def peel_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of new wallets that each pass most of what they received on to the next."""
    return layering.peel_chains(ChainData(spark, data_dir).whole_history)


def mixer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each wallet's received tokens that stems from mixers, up to six transfers back."""
    d = ChainData(spark, data_dir)
    return layering.mixer_exposure(d.whole_history, d.landed("entity_addresses"))


def scatter_gather_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums split over at least three wallets and brought together again at one address."""
    d = ChainData(spark, data_dir)
    known = d.landed("entity_addresses").select("address").unionByName(d.registry_table.select("address"))
    return layering.scatter_gather_flows(d.whole_history, known)


def dormant_reactivations(spark: SparkSession, data_dir: str, min_silence: int = layering.MIN_SILENCE) -> DataFrame:
    """Transfers with which wallets send again after a long silence."""
    return layering.dormant_reactivations(ChainData(spark, data_dir).whole_history, min_silence)


def exchange_deposit_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled wallets that pass tokens on to a single exchange, its likely deposit addresses."""
    d = ChainData(spark, data_dir)
    return layering.exchange_deposit_addresses(d.whole_history, d.landed("entity_addresses"), d.registry_table)


# ---- settlement -----------------------------------------------------------------------

def ether_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ether received, sent and paid in fees per address, by the receipts of its transactions."""
    d = ChainData(spark, data_dir)
    return settlement.ether_ledger(d.transactions, d.landed("chain_receipts"))


def block_fee_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base fee, fullness, and fees paid, burned and tipped per block."""
    d = ChainData(spark, data_dir)
    return settlement.block_fee_market(d.landed("chain_headers"), d.landed("chain_receipts"))


def contract_method_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which contract methods use up the gas, what their callers pay and how often calls fail."""
    d = ChainData(spark, data_dir)
    return settlement.contract_method_gas(d.blocks, d.landed("chain_receipts"), d.registry)


# ---- time series ----------------------------------------------------------------------

def hourly_transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer count, volume and whale count per hour of block time."""
    d = ChainData(spark, data_dir)
    return timeseries.hourly_transfer_volume(d.transfers, d.headers)


def hourly_gas_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas price level and spread per hour of block time."""
    d = ChainData(spark, data_dir)
    return timeseries.hourly_gas_price(d.prices, d.headers)


def exchange_hourly_netflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly token inflow to and outflow from exchange addresses."""
    d = ChainData(spark, data_dir)
    return timeseries.exchange_hourly_netflow(d.transfers, d.headers, d.registry_table)


def exchange_daily_netflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily token inflow to and outflow from each exchange entity."""
    d = ChainData(spark, data_dir)
    return timeseries.exchange_daily_netflow(d.transfers, d.headers, d.registry_table, d.registry)


def structuring_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender-hours whose sub-threshold transfers add up to the whale threshold."""
    d = ChainData(spark, data_dir)
    return timeseries.structuring_candidates(d.transfers, d.headers)


def round_amount_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders sending two or more round-sized transfers (whole hundreds) within one hour."""
    d = ChainData(spark, data_dir)
    return timeseries.round_amount_transfers(d.transfers, d.headers)


def gas_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling mean and spread of per-block mean gas price over 20 blocks with transactions."""
    return timeseries.gas_volatility(ChainData(spark, data_dir).prices)


# ---- distributions --------------------------------------------------------------------

def transfer_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer sizes on a decade scale: count and volume per bucket."""
    return distribution.transfer_size_histogram(ChainData(spark, data_dir).transfers)


def transfer_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and tail quantiles of transfer sizes."""
    return distribution.transfer_size_quantiles(ChainData(spark, data_dir).transfers)


def gas_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail gas prices."""
    return distribution.gas_price_quantiles(ChainData(spark, data_dir).prices)


# ---- landing audits -------------------------------------------------------------------

def landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks and log batches that landed more than once."""
    d = ChainData(spark, data_dir)
    return audit.landing_duplicates(d.blocks, d.logs)


def block_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of block numbers that never landed."""
    return audit.block_gaps(ChainData(spark, data_dir).headers)


def chain_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed blocks that do not chain to their predecessor by parent hash."""
    return audit.chain_continuity(ChainData(spark, data_dir).blocks)


def address_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded address with its EIP-55 checksum spelling."""
    d = ChainData(spark, data_dir)
    return checksums.address_checksums(d.transactions, d.transfers)


# ---- risk -----------------------------------------------------------------------------

def sender_amount_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers unusually large or small for their own sender (|z| >= 3)."""
    return risk.sender_amount_zscores(ChainData(spark, data_dir).transfers)


def transfer_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer scored against its sender's learned normal size."""
    return risk.transfer_anomalies(ChainData(spark, data_dir).transfers)


def wallet_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural risk score and flag of every address."""
    d = ChainData(spark, data_dir)
    return risk.wallet_risk_scores(d.transfers, d.headers, d.registry)
