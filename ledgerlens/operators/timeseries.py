"""Series over block time: hourly volume, gas price level and spread, exchange net flow,
rolling gas volatility and structuring windows.

Block time comes from the block headers (one row per block). Transfer series are first
reduced to one row per block (or per sender and block), so the join with the headers
moves per-block partials, not transfers; the hour is then a second small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.constants import WHALE_THRESHOLD
from ledgerlens.functions.addresses import address_key
from ledgerlens.operators.labels import EntityRegistry
from ledgerlens.operators.ordering import sequence_index

STRUCTURING_FLOOR = 10000
# Transfers of a whole multiple of this many tokens (whole hundreds) count as round amounts.
ROUND_UNIT = 100


def _hours(headers: DataFrame) -> DataFrame:
    return headers.select("block_number", F.date_trunc("hour", "block_time").alias("hour_start"))


def _zero_amount():
    return F.lit(0).cast("decimal(38,6)")


def hourly_transfer_volume(transfers: DataFrame, headers: DataFrame, threshold=WHALE_THRESHOLD) -> DataFrame:
    """Per hour of block time: transfer count, volume and whale count."""
    per_block = transfers.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"),
        F.count_if(F.col("amount") >= F.lit(threshold)).alias("w"))
    return (per_block.join(_hours(headers), "block_number")
            .groupBy("hour_start")
            .agg(F.sum("n").alias("transfer_count"), F.sum("v").cast("decimal(38,6)").alias("volume"),
                 F.sum("w").alias("whale_count")))


def hourly_gas_price(transactions: DataFrame, headers: DataFrame) -> DataFrame:
    """Per hour of block time: count, mean, min, max and population standard deviation of gas price."""
    tx = transactions.select("block_number", "gas_price_gwei").join(_hours(headers), "block_number")
    return tx.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("tx_count"),
        (F.sum("gas_price_gwei").cast("double") / F.count(F.lit(1))).alias("avg_gas_gwei"),
        F.min("gas_price_gwei").alias("min_gas_gwei"),
        F.max("gas_price_gwei").alias("max_gas_gwei"),
        F.stddev_pop(F.col("gas_price_gwei").cast("double")).alias("stddev_gas_gwei"))


def _exchange_flows(transfers: DataFrame, registry: DataFrame, category: str) -> DataFrame:
    """Transfers into or out of the addresses of ``category`` (``inbound``/``outbound`` flags),
    with ``exchange_address`` the end that belongs to the category. Transfers between two such
    addresses or between two others are dropped."""
    exchanges = (registry.where(F.col("category") == F.lit(category))
                 .select(address_key(F.col("address")).alias("address")).distinct())
    flagged = (transfers
               .join(exchanges.select(F.col("address").alias("from_address"), F.lit(True).alias("fx")),
                     "from_address", "left")
               .join(exchanges.select(F.col("address").alias("to_address"), F.lit(True).alias("tx")),
                     "to_address", "left"))
    inbound = F.col("tx").isNotNull() & F.col("fx").isNull()
    outbound = F.col("fx").isNotNull() & F.col("tx").isNull()
    return flagged.where(inbound | outbound).select(
        "block_number", "amount", inbound.alias("inbound"), outbound.alias("outbound"),
        F.when(inbound, F.col("to_address")).otherwise(F.col("from_address")).alias("exchange_address"))


def _flow_sums() -> list:
    inbound, outbound = F.col("inbound"), F.col("outbound")
    return [F.sum(F.when(inbound, F.col("amount"))).alias("i"), F.count_if(inbound).alias("ic"),
            F.sum(F.when(outbound, F.col("amount"))).alias("o"), F.count_if(outbound).alias("oc")]


def _flow_columns(*keys: str) -> list:
    return [*keys, "inflow", "outflow", (F.col("inflow") - F.col("outflow")).cast("decimal(38,6)").alias("netflow"),
            "inflow_count", "outflow_count"]


def _rolled_up() -> list:
    return [F.coalesce(F.sum("i"), _zero_amount()).cast("decimal(38,6)").alias("inflow"),
            F.coalesce(F.sum("o"), _zero_amount()).cast("decimal(38,6)").alias("outflow"),
            F.sum("ic").alias("inflow_count"), F.sum("oc").alias("outflow_count")]


def exchange_hourly_netflow(transfers: DataFrame, headers: DataFrame, registry: DataFrame,
                            category: str = "exchange") -> DataFrame:
    """Per hour: token inflow to and outflow from exchange addresses, and their difference.

    Transfers between two exchanges or two non-exchanges are not counted.
    """
    flows = _exchange_flows(transfers, registry, category)
    per_block = flows.groupBy("block_number").agg(*_flow_sums())
    hourly = per_block.join(_hours(headers), "block_number").groupBy("hour_start").agg(
        *_rolled_up())
    return hourly.select(*_flow_columns("hour_start"))


def exchange_daily_netflow(transfers: DataFrame, headers: DataFrame, registry_table: DataFrame,
                           registry: EntityRegistry, category: str = "exchange") -> DataFrame:
    """Per UTC day and exchange entity: token inflow, outflow, their difference and counts.

    The entity is the label of the exchange end by the label rule, so addresses sharing a label
    are one entity. Sums are taken per (block, exchange address) first, so a busy exchange is
    combined map-side; block times and labels are joined to those partial sums only.
    """
    flows = _exchange_flows(transfers, registry_table, category)
    per_block = flows.groupBy("block_number", "exchange_address").agg(*_flow_sums())
    days = headers.select("block_number", F.to_date("block_time").alias("day"))
    per_address = (per_block.join(days, "block_number").groupBy("day", "exchange_address")
                   .agg(F.sum("i").alias("i"), F.sum("ic").alias("ic"), F.sum("o").alias("o"), F.sum("oc").alias("oc")))
    labelled = registry.with_label(per_address, "exchange_address", "entity")
    daily = labelled.groupBy("day", "entity").agg(*_rolled_up())
    return daily.select(*_flow_columns("day", "entity"))


def structuring_candidates(transfers: DataFrame, headers: DataFrame, threshold=WHALE_THRESHOLD,
                           floor=STRUCTURING_FLOOR, min_count: int = 3) -> DataFrame:
    """Senders whose sub-threshold transfers (floor <= amount < threshold) in one clock hour
    number at least ``min_count`` and add up to at least the threshold."""
    band = transfers.where((F.col("amount") >= F.lit(floor)) & (F.col("amount") < F.lit(threshold)))
    per_block = band.groupBy("from_address", "block_number").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    hourly = (per_block.join(_hours(headers), "block_number")
              .groupBy("from_address", F.col("hour_start").alias("window_start"))
              .agg(F.sum("n").alias("transfer_count"), F.sum("v").cast("decimal(38,6)").alias("total_amount")))
    return (hourly.where((F.col("transfer_count") >= min_count) & (F.col("total_amount") >= F.lit(threshold)))
            .select("from_address", "window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "transfer_count", "total_amount"))


def round_amount_transfers(transfers: DataFrame, headers: DataFrame, unit=ROUND_UNIT,
                           min_count: int = 2) -> DataFrame:
    """Senders who, within one clock hour of block time, send at least ``min_count`` transfers
    of a whole positive multiple of ``unit`` tokens: how many, their volume, and the share of
    the sender's transfers in that hour that were round.

    Counted per (sender, block) first, so a hot sender is combined map-side before the join to
    block hours and the shuffle on (sender, hour).
    """
    is_round = (F.col("amount") >= F.lit(unit)) & ((F.col("amount") % F.lit(unit)) == F.lit(0))
    per_block = transfers.groupBy("from_address", "block_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_round).alias("rn"),
        F.sum(F.when(is_round, F.col("amount"))).alias("rv"))
    hourly = (per_block.join(_hours(headers), "block_number")
              .groupBy("from_address", "hour_start")
              .agg(F.sum("n").alias("transfer_count"), F.sum("rn").alias("round_count"),
                   F.sum("rv").cast("decimal(38,6)").alias("round_volume")))
    return (hourly.where(F.col("round_count") >= min_count)
            .select("from_address", "hour_start", "transfer_count", "round_count", "round_volume",
                    (F.col("round_count") / F.col("transfer_count")).alias("round_share")))


def gas_volatility(transactions: DataFrame, window_blocks: int = 20) -> DataFrame:
    """Rolling mean and population standard deviation of per-block mean gas price over each
    block and the ``window_blocks - 1`` blocks with transactions just below it.

    Blocks are numbered in order with ``sequence_index``; each block's mean is then sent to
    the ``window_blocks`` windows that contain it and every window is one group, so no
    global single-partition window is needed.
    """
    per_block = (transactions.groupBy("block_number")
                 .agg((F.sum("gas_price_gwei").cast("double") / F.count(F.lit(1))).alias("avg_gas")))
    numbered = sequence_index(per_block, "block_number")
    spread = numbered.select(
        F.explode(F.sequence(F.col("seq"), F.col("seq") + F.lit(window_blocks - 1))).alias("window_seq"),
        "avg_gas")
    windows = spread.groupBy("window_seq").agg(
        F.count(F.lit(1)).cast("int").alias("window_blocks"),
        F.avg("avg_gas").alias("rolling_mean"),
        F.stddev_pop("avg_gas").alias("rolling_stddev"))
    return (numbered.join(windows, numbered["seq"] == windows["window_seq"])
            .select("block_number", "avg_gas", "window_blocks", "rolling_mean", "rolling_stddev"))
