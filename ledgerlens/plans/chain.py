"""The landed chain tables of one data folder, decoded on demand.

A data folder holds ``chain_blocks``, ``chain_logs`` and ``entity_registry`` as Parquet
(``<folder>/<name>.parquet``) or as JSON lines (``<name>.json``). Some jobs read further tables there: ``archive_logs`` with older
logs, ``entity_addresses``, ``chain_receipts``, ``chain_headers`` and ``rpc_responses``. Decoded tables are lazy DataFrames: nothing runs until a
job asks for a result, and Catalyst prunes whatever a job does not read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import decode
from ledgerlens.operators.labels import EntityRegistry
from ledgerlens.operators.wallets import wallet_key
from ledgerlens.sources.landed import read_blocks, read_landed, read_logs, read_registry, table_path
from ledgerlens.sources.tables import path_exists


class ChainData:
    """Raw and decoded views over the landed tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt or ("json" if path_exists(spark, table_path(data_dir, "chain_blocks", "json")) else "parquet")

    @cached_property
    def blocks(self) -> DataFrame:
        return read_blocks(self.spark, table_path(self.data_dir, "chain_blocks", self.fmt), self.fmt)

    @cached_property
    def logs(self) -> DataFrame:
        return read_logs(self.spark, table_path(self.data_dir, "chain_logs", self.fmt), self.fmt)

    @cached_property
    def archive_logs(self) -> DataFrame:
        return read_logs(self.spark, table_path(self.data_dir, "archive_logs", self.fmt), self.fmt)

    def landed(self, name: str) -> DataFrame:
        """Another landed table, such as ``entity_addresses`` or ``chain_receipts``, as it is."""
        return read_landed(self.spark, self.data_dir, name, self.fmt)

    @cached_property
    def registry_table(self) -> DataFrame:
        return read_registry(self.spark, table_path(self.data_dir, "entity_registry", self.fmt), self.fmt)

    @cached_property
    def registry(self) -> EntityRegistry:
        return EntityRegistry(self.registry_table)

    @cached_property
    def transactions(self) -> DataFrame:
        return decode.decode_transactions(self.blocks)

    @cached_property
    def prices(self) -> DataFrame:
        """The transactions without their texts, for counts and gas prices."""
        return decode.decode_prices(self.blocks)

    def transactions_sent_by(self, address: str) -> DataFrame:
        """The transactions of one sender, in order; the others leave before anything is shuffled."""
        return decode.transactions_from_parsed(decode.parse_transactions(self.blocks, sender=wallet_key(address)))

    @cached_property
    def transfers(self) -> DataFrame:
        return decode.decode_transfers(self.logs)

    @cached_property
    def whole_history(self) -> DataFrame:
        """Recent and archived token transfers."""
        return decode.decode_transfers(self.logs.unionByName(self.archive_logs))

    @cached_property
    def rejects(self) -> DataFrame:
        return decode.decode_rejects(self.blocks, self.logs)

    @cached_property
    def headers(self) -> DataFrame:
        return decode.decode_block_headers(self.blocks)
