"""Entity labels: the registry lookup with the dashboard's fallbacks.

Rule: a NULL or empty address gives the missing-address sentinel; otherwise the address
is lower-cased and stripped of surrounding Unicode white space and looked up; a hit gives
the registry label exactly as stored, a miss gives the address unchanged. The registry is
a small dimension, joined with a size-checked broadcast so the fact side never shuffles.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.addresses import address_key, label_or_fallback

_ids = itertools.count()


class EntityRegistry:
    """Known entities keyed by lower-case address, ready for repeated lookups.

    Keys are normalised like lookups, and a key entered twice keeps its smallest label
    and category, so a lookup never multiplies rows.
    """

    def __init__(self, registry: DataFrame):
        self.entities = (registry
                         .select(address_key(F.col("address")).alias("address"), "label", "category")
                         .where(F.col("address").isNotNull())
                         .groupBy("address")
                         .agg(F.min("label").alias("label"), F.min("category").alias("category")))

    def with_label(self, df: DataFrame, address_col: str, label_col: str) -> DataFrame:
        """Add ``label_col``: the label of ``address_col`` by the label rule."""
        n = next(_ids)
        key, hit = f"__lk{n}", f"__lv{n}"
        dim = self.entities.select(F.col("address").alias(key), F.col("label").alias(hit))
        joined = df.join(dim, address_key(F.col(address_col)) == F.col(key), "left")
        return joined.withColumn(label_col, label_or_fallback(F.col(address_col), F.col(hit))).drop(key, hit)

    def with_category(self, df: DataFrame, address_col: str, category_col: str,
                      default: str | None = None) -> DataFrame:
        """Add ``category_col``: the registry category of ``address_col`` (``default`` on a miss or NULL)."""
        n = next(_ids)
        key, hit = f"__ck{n}", f"__cv{n}"
        dim = self.entities.select(F.col("address").alias(key), F.col("category").alias(hit))
        joined = df.join(dim, address_key(F.col(address_col)) == F.col(key), "left")
        value = F.col(hit) if default is None else F.coalesce(F.col(hit), F.lit(default))
        return joined.withColumn(category_col, value).drop(key, hit)
