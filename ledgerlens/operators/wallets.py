"""Wallet and address profiles: histories, counterparties, flows, first funders, entities.

Single-wallet views filter on equality of the stored lower-case address columns, which
Parquet can push down; whole-table profiles are one hash aggregate over an exploded
(address, side) view, so a hot address is combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.constants import WHALE_THRESHOLD
from ledgerlens.functions.addresses import address_key
from ledgerlens.operators.labels import EntityRegistry


def wallet_key(wallet: str) -> str:
    """A wallet parameter as stored: lower case, surrounding white space removed."""
    return wallet.strip().lower()


def _zero_amount():
    return F.lit(0).cast("decimal(38,6)")


def _zero_count():
    return F.lit(0).cast("bigint")


def wallet_eth_history(transactions: DataFrame, registry: EntityRegistry, wallet: str) -> DataFrame:
    """Native transactions sent by the wallet (outbound only), newest first, recipients labelled."""
    sent = transactions.where(F.col("from_address") == F.lit(wallet_key(wallet)))
    labelled = registry.with_label(sent, "to_address", "to_label")
    return (labelled.orderBy(F.desc("block_number"), F.asc("tx_index"))
            .select("block_number", "tx_hash", "to_address", "value_eth", "gas_price_gwei", "to_label"))


def wallet_token_history(transfers: DataFrame, registry: EntityRegistry, wallet: str) -> DataFrame:
    """Token transfers sent or received by the wallet, newest first, both ends labelled.

    One scan with OR, so a self-transfer appears once.
    """
    key = F.lit(wallet_key(wallet))
    rows = transfers.where((F.col("from_address") == key) | (F.col("to_address") == key))
    labelled = registry.with_label(registry.with_label(rows, "from_address", "from_label"), "to_address", "to_label")
    return (labelled.orderBy(F.desc("block_number"), F.asc("log_index"))
            .select("block_number", "tx_hash", "from_address", "to_address", "amount", "from_label", "to_label"))


def wallet_summary(transactions: DataFrame, transfers: DataFrame, registry: EntityRegistry, wallet: str) -> DataFrame:
    """One row: the wallet's label, its outbound transaction count and its transfer count."""
    key = F.lit(wallet_key(wallet))
    eth = transactions.where(F.col("from_address") == key).agg(F.count(F.lit(1)).alias("eth_tx_count"))
    tok = (transfers.where((F.col("from_address") == key) | (F.col("to_address") == key))
           .agg(F.count(F.lit(1)).alias("transfer_count")))
    row = eth.crossJoin(tok).withColumn("wallet", F.lit(wallet))
    return registry.with_label(row, "wallet", "entity_label").select("entity_label", "eth_tx_count", "transfer_count")


def wallet_counterparties(transfers: DataFrame, registry: EntityRegistry, wallet: str) -> DataFrame:
    """Every counterparty of the wallet with amounts sent to and received from it, labelled.

    A self-transfer makes the wallet its own counterparty, once on each side.
    """
    key = F.lit(wallet_key(wallet))
    rows = transfers.where((F.col("from_address") == key) | (F.col("to_address") == key))
    sides = rows.select(F.explode(F.array(
        F.when(F.col("from_address") == key,
               F.struct(F.col("to_address").alias("counterparty"), F.lit(True).alias("sent"), "amount")),
        F.when(F.col("to_address") == key,
               F.struct(F.col("from_address").alias("counterparty"), F.lit(False).alias("sent"), "amount")),
    )).alias("s")).where(F.col("s").isNotNull()).select("s.*")
    per = sides.groupBy("counterparty").agg(
        F.count_if("sent").alias("sent_count"),
        F.coalesce(F.sum(F.when(F.col("sent"), F.col("amount"))), _zero_amount()).alias("sent_amount"),
        F.count_if(~F.col("sent")).alias("received_count"),
        F.coalesce(F.sum(F.when(~F.col("sent"), F.col("amount"))), _zero_amount()).alias("received_amount"))
    return registry.with_label(per, "counterparty", "label").select(
        "counterparty", "sent_count", "sent_amount", "received_count", "received_amount", "label")


def _flow_sides(transfers: DataFrame) -> DataFrame:
    """Two rows per transfer: (recipient, inbound) and (sender, outbound)."""
    return transfers.select("block_number", "amount", F.explode(F.array(
        F.struct(F.col("to_address").alias("address"), F.lit(True).alias("inbound")),
        F.struct(F.col("from_address").alias("address"), F.lit(False).alias("inbound")))).alias("s")
    ).select("block_number", "amount", "s.address", "s.inbound")


def wallet_net_flow(transfers: DataFrame) -> DataFrame:
    """Inflow, outflow and net flow of every address (a self-transfer nets to zero)."""
    per = _flow_sides(transfers).groupBy("address").agg(
        F.count_if("inbound").alias("transfers_in"),
        F.coalesce(F.sum(F.when(F.col("inbound"), F.col("amount"))), _zero_amount()).alias("inflow"),
        F.count_if(~F.col("inbound")).alias("transfers_out"),
        F.coalesce(F.sum(F.when(~F.col("inbound"), F.col("amount"))), _zero_amount()).alias("outflow"))
    return per.withColumn("net_flow", (F.col("inflow") - F.col("outflow")).cast("decimal(38,6)"))


def size_bucket(amount):
    """Decade bucket of an amount: 0 below 1, k for 10^(k-1) <= amount < 10^k, 10 from 10^9.

    Exact decimal comparisons, so amounts on a power of ten land in the right bucket.
    """
    return sum((F.when(amount >= F.lit(10 ** k).cast("decimal(38,6)"), 1).otherwise(0) for k in range(10)),
               F.lit(0)).cast("int")


def wallet_size_distribution(transfers: DataFrame, wallet: str) -> DataFrame:
    """The wallet's sent and received transfer sizes per decade bucket."""
    key = F.lit(wallet_key(wallet))
    rows = transfers.where((F.col("from_address") == key) | (F.col("to_address") == key))
    sides = rows.select("amount", F.explode(F.array(
        F.when(F.col("from_address") == key, F.lit("sent")),
        F.when(F.col("to_address") == key, F.lit("received")))).alias("direction")
    ).where(F.col("direction").isNotNull())
    return (sides.groupBy("direction", size_bucket(F.col("amount")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("transfer_count"), F.sum("amount").alias("volume")))


def counterparty_flows(transfers: DataFrame) -> DataFrame:
    """Weighted edges of the transfer graph: per ordered (sender, recipient) pair."""
    return transfers.groupBy("from_address", "to_address").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum("amount").alias("total_amount"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"))


def address_first_last_seen(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """First and last block of every address, with its transaction and transfer appearances.

    A self-addressed row names its address once (``array_distinct``).
    """
    def sides(df: DataFrame, is_tx: bool) -> DataFrame:
        return (df.select("block_number",
                          F.explode(F.array_distinct(F.array("from_address", "to_address"))).alias("address"))
                .where(F.col("address").isNotNull())
                .withColumn("is_tx", F.lit(is_tx)))

    both = sides(transactions, True).unionByName(sides(transfers, False))
    return both.groupBy("address").agg(
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.count_if("is_tx").alias("tx_appearances"),
        F.count_if(~F.col("is_tx")).alias("transfer_appearances"))


def first_funder(transfers: DataFrame) -> DataFrame:
    """For each recipient, the sender of its first receipt by (block_number, log_index).

    A ``min`` over a struct led by the ordering key: partial on the map side, so a
    recipient that receives a third of all transfers is reduced before the shuffle.
    """
    first = (transfers.where(F.col("from_address") != F.col("to_address"))
             .groupBy(F.col("to_address").alias("address"))
             .agg(F.min(F.struct("block_number", "log_index", "from_address", "amount")).alias("f")))
    return first.select("address", F.col("f.from_address").alias("funder"),
                        F.col("f.block_number").alias("first_block"), F.col("f.amount").alias("first_amount"))


def address_labels(transactions: DataFrame, transfers: DataFrame, registry: EntityRegistry) -> DataFrame:
    """Every address of the decoded tables (and NULL, if a recipient is missing) with its label."""
    addresses = (transactions.select(F.explode(F.array("from_address", "to_address")).alias("address"))
                 .unionByName(transfers.select(F.explode(F.array("from_address", "to_address")).alias("address")))
                 .distinct())
    return registry.with_label(addresses, "address", "label").select("address", "label")


def entity_activity(transactions: DataFrame, transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Every registry entity, seen or not: transfers sent and received, amounts, transactions sent.

    The facts are first cut to registry addresses with a semi-join, so only entity rows reach the
    aggregation shuffle.
    """
    keys = registry.select(address_key(F.col("address")).alias("address")).distinct()
    flows = _flow_sides(transfers).join(keys, "address", "left_semi").groupBy("address").agg(
        F.count_if(~F.col("inbound")).alias("sent_count"),
        F.sum(F.when(~F.col("inbound"), F.col("amount"))).alias("sent_amount"),
        F.count_if("inbound").alias("received_count"),
        F.sum(F.when(F.col("inbound"), F.col("amount"))).alias("received_amount"))
    sent_tx = (transactions.select(F.col("from_address").alias("address"))
               .join(keys, "address", "left_semi")
               .groupBy("address").agg(F.count(F.lit(1)).alias("tx_sent_count")))
    base = registry.withColumn("_key", address_key(F.col("address")))
    return (base.join(flows.withColumnRenamed("address", "_key"), "_key", "left")
            .join(sent_tx.withColumnRenamed("address", "_key"), "_key", "left")
            .select("address", "label", "category",
                    F.coalesce("sent_count", _zero_count()).alias("sent_count"),
                    F.coalesce("sent_amount", _zero_amount()).alias("sent_amount"),
                    F.coalesce("received_count", _zero_count()).alias("received_count"),
                    F.coalesce("received_amount", _zero_amount()).alias("received_amount"),
                    F.coalesce("tx_sent_count", _zero_count()).alias("tx_sent_count")))


def entity_flow_matrix(transfers: DataFrame, registry: EntityRegistry, threshold=WHALE_THRESHOLD) -> DataFrame:
    """Token flow between entity categories ('unlabelled' for unknown addresses or NULL category)."""
    with_from = registry.with_category(transfers, "from_address", "from_category", "unlabelled")
    with_both = registry.with_category(with_from, "to_address", "to_category", "unlabelled")
    return with_both.groupBy("from_category", "to_category").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum("amount").alias("volume"),
        F.count_if(F.col("amount") >= F.lit(threshold)).alias("whale_count"))


def whale_feed(transfers: DataFrame, registry: EntityRegistry, threshold=WHALE_THRESHOLD) -> DataFrame:
    """Every transfer of at least the threshold, newest first, both ends labelled; no limit."""
    whales = transfers.where(F.col("amount") >= F.lit(threshold))
    labelled = registry.with_label(registry.with_label(whales, "from_address", "from_entity"),
                                   "to_address", "to_entity")
    return labelled.orderBy(F.desc("block_number"), F.desc("amount"), F.asc("log_index")).select(
        "block_number", F.col("amount").alias("usdt_amount"), "from_address", "to_address", "tx_hash", "from_entity", "to_entity")


def contract_deployments(transactions: DataFrame, registry: EntityRegistry) -> DataFrame:
    """Per deployer: transactions that create a contract (no recipient), the ether sent with
    them and the blocks of the first and last one, labelled.

    One hash aggregate on the deployer, combined map-side, so a factory deploying in every
    block is summed before the shuffle.
    """
    created = transactions.where(F.col("to_address").isNull() | (F.col("to_address") == F.lit("")))
    per = created.groupBy(F.col("from_address").alias("deployer")).agg(
        F.count(F.lit(1)).alias("deployments"),
        F.sum("value_eth").alias("value_eth"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"))
    return (registry.with_label(per, "deployer", "deployer_label")
            .select("deployer", "deployments", "value_eth", "first_block", "last_block", "deployer_label"))
