"""Readers of landed raw inputs: block responses, event logs and the entity registry.

Every read applies a fixed schema, so a malformed file never changes column types and
no inference pass scans the data. Parquet and JSON lines (the JSON-RPC shape) are both
accepted; Parquet pushes filters and prunes columns, including nested ones. Of a JSON line that
cannot be read, the text is kept in a column of its own, from where ingestion rejects it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens import schemas

UNREADABLE = "_corrupt_record"


def landed_schema(schema: T.StructType, fmt: str) -> T.StructType:
    """The schema to read landed files with."""
    return T.StructType([*schema, T.StructField(UNREADABLE, T.StringType())]) if fmt == "json" else schema


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    reader = spark.read.schema(landed_schema(schema, fmt))
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported landed format: {fmt}")


def read_blocks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed block responses with their full transactions."""
    return _read(spark, path, schemas.RAW_BLOCK, fmt)


def read_logs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed event logs."""
    return _read(spark, path, schemas.RAW_LOG, fmt)


def read_registry(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Known entities: address, label, category."""
    return _read(spark, path, schemas.REGISTRY, fmt)


# Landed tables that are read as they are, with their schemas.
LANDED_TABLES = {
    "entity_addresses": schemas.ENTITY_ADDRESSES,
    "chain_receipts": schemas.RAW_RECEIPT,
    "chain_headers": schemas.RAW_HEADER,
    "rpc_responses": schemas.RPC_RESPONSE,
}


def read_landed(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A landed table of ``LANDED_TABLES`` in a data directory."""
    return _read(spark, table_path(data_dir, name, fmt), LANDED_TABLES[name], fmt)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of a landed table inside a data directory (``<dir>/<name>.parquet`` or ``.json``)."""
    return os.path.join(data_dir, f"{name}.{fmt}")
