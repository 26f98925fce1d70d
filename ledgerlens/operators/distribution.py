"""Distributions of transfer sizes and gas prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.wallets import size_bucket

TRANSFER_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
GAS_QUANTILES = (0.5, 0.9, 0.99)

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def transfer_size_histogram(transfers: DataFrame) -> DataFrame:
    """Transfer count and volume per decade bucket of amount (0: below 1; 10: from 10^9)."""
    per = transfers.groupBy(size_bucket(F.col("amount")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("transfer_count"), F.sum("amount").alias("volume"))
    lower = F.when(F.col("bucket") == 0, F.lit(0)).otherwise(F.pow(F.lit(10), F.col("bucket") - 1))
    upper = F.when(F.col("bucket") < 10, F.pow(F.lit(10), F.col("bucket")))
    return per.select("bucket",
                      lower.cast("decimal(38,6)").alias("lower_bound"),
                      upper.cast("decimal(38,6)").alias("upper_bound"),
                      "transfer_count", "volume")


def approx_quantiles(df: DataFrame, column: str, quantiles, out_name: str,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile q with a value of ``column`` near rank q * n (Greenwald-Khanna sketch,
    merged across partitions; no sort of the data). No rows when the input is empty."""
    qs = [float(q) for q in quantiles]
    sketch = df.agg(F.percentile_approx(F.col(column).cast("double"), qs, accuracy).alias("v"))
    return (sketch.where(F.col("v").isNotNull())
            .select(F.posexplode("v").alias("i", out_name))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), out_name))


def transfer_size_quantiles(transfers: DataFrame, quantiles=TRANSFER_QUANTILES) -> DataFrame:
    return approx_quantiles(transfers, "amount", quantiles, "amount")


def gas_price_quantiles(transactions: DataFrame, quantiles=GAS_QUANTILES) -> DataFrame:
    return approx_quantiles(transactions, "gas_price_gwei", quantiles, "gas_price_gwei")
