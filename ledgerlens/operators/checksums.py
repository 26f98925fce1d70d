"""The address dimension: every decoded address with its EIP-55 display spelling.

Decoding stores lower-case addresses so filters and joins stay exact and push down; the
checksum spelling is only for display, so it is computed once per distinct address
(one shuffle on the address) with an Arrow-batched pandas UDF, never per transfer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.checksum import checksum_address


def distinct_addresses(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    return (transactions.select(F.explode(F.array("from_address", "to_address")).alias("address"))
            .unionByName(transfers.select(F.explode(F.array("from_address", "to_address")).alias("address")))
            .where(F.col("address").isNotNull())
            .distinct())


def address_checksums(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    return distinct_addresses(transactions, transfers).select(
        "address", checksum_address(F.col("address")).alias("checksum_address"))
