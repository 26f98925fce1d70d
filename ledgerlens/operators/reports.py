"""Dashboard tables: ranked and traced results rendered with display texts.

Formatting is a projection over already-ordered, already-limited results, so it adds
no shuffle; ``format_number`` runs on doubles to agree with Python's ``,.2f``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.formatting import gwei_text, usd_or_dash, usd_text


def top_senders_report(top: DataFrame) -> DataFrame:
    return top.select("entity_label", "total_transfers",
                      usd_text(F.col("total_usdt_sent")).alias("total_usdt_sent"),
                      usd_text(F.col("avg_transfer_size")).alias("avg_transfer_size"))


def top_gas_report(top: DataFrame) -> DataFrame:
    return top.select("entity_label", "total_txs",
                      gwei_text(F.col("avg_gas_gwei")).alias("avg_gas_gwei"),
                      gwei_text(F.col("max_gas_gwei")).alias("max_gas_gwei"))


def wallet_report(history: DataFrame) -> DataFrame:
    return history.select("block_number", "tx_hash", "from_address", "to_address",
                          usd_text(F.col("amount")).alias("amount"), "from_label", "to_label")


def whale_report(feed: DataFrame) -> DataFrame:
    return feed.select("block_number", usd_text(F.col("usdt_amount")).alias("usdt_amount"),
                       "from_entity", "to_entity", "tx_hash")


def trail_report(trace: DataFrame) -> DataFrame:
    return trace.select(F.col("source_label").alias("source_entity"),
                        F.col("hop_1_label").alias("hop_1_target"),
                        usd_or_dash(F.col("hop_1_amount")).alias("hop_1_vol"),
                        F.col("hop_2_label").alias("hop_2_target"),
                        usd_or_dash(F.col("hop_2_amount")).alias("hop_2_vol"))
