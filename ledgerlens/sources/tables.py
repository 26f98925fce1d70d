"""The stored decoded tables: Parquet written in batches, made visible by commits.

Several jobs may write one table at once, and each may stop at any moment. A writer puts its rows into
a staging folder of its own and then commits: it creates the table's next version file, which lists the
batches that hold the rows of each partition. Only one writer can create a version; the others look at
what it added, leave out rows that it stored too, and try the version after it. A batch that was never
committed is never read, so whatever was interrupted is simply run again.

* ``append_new`` adds the rows whose key is not stored yet.
* ``merge`` is an upsert: it also replaces stored rows that differ, by rewriting their partitions.
* ``compact`` rewrites partitions that consist of many batches as one.

New rows and rewritten ones lie in folders of their own, so a stream over the new rows takes each row
once, however often it is rewritten. Committed batches are moved there from staging; whoever finds one
that its writer could not move any more does so.

The file system must rename atomically and not over an existing file, as HDFS does. On local disks
that holds among the writers of one session. A table that has never been written reads as an empty
DataFrame with its fixed schema.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas as S

# name: (schema, key columns, partition columns)
TABLES = {
    "transactions": (S.TRANSACTIONS, ["block_number", "tx_index"], ["block_bucket"]),
    "token_transfers": (S.TOKEN_TRANSFERS, ["block_number", "log_index"], ["block_bucket"]),
    "rejects": (S.REJECTS, ["source", "block_number", "record_index", "tx_hash", "reason"],
                ["source", "block_bucket"]),
    "blocks": (S.BLOCKS, ["block_number"], ["block_bucket"]),
    "alerts": (S.ALERTS, ["block_number", "log_index"], ["block_bucket"]),
    "deliveries": (S.DELIVERIES, ["block_number", "log_index"], ["block_bucket"]),
    "whale_feed": (S.WHALE_FEED, ["block_number", "log_index"], ["block_bucket"]),
    "block_activity_live": (S.BLOCK_ACTIVITY_LIVE, ["block_number"], ["block_bucket"]),
    "sender_totals_live": (S.SENDER_TOTALS_LIVE, ["wallet_address"], ["key_bucket"]),
    "overview_live": (S.OVERVIEW_LIVE, ["scope"], ["scope"]),
    "block_transfer_totals": (S.BLOCK_TRANSFER_TOTALS, ["block_number"], ["month"]),
    "hourly_volume_live": (S.HOURLY_VOLUME_LIVE, ["hour_start"], ["month"]),
    "sender_block_band": (S.SENDER_BLOCK_BAND, ["block_number", "from_address"], ["month"]),
    "structuring_alerts": (S.STRUCTURING_ALERTS, ["from_address", "window_start"], ["month"]),
}
TABLE_SCHEMAS = {name: spec[0] for name, spec in TABLES.items()}
TABLE_KEYS = {name: spec[1] for name, spec in TABLES.items()}
PARTITION_COLUMNS = {name: spec[2] for name, spec in TABLES.items()}


_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_VERSIONS_KEPT = 20
_FILE_BYTES = 128 << 20
_creating = threading.Lock()


def hadoop_fs(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in its terms."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return fs.exists(jpath)


def new_store(spark: SparkSession) -> str:
    """A store folder of its own on shared storage, for a job that names none.

    Jobs that run at once must not write one store: each table takes one writer at a time.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared.rstrip('/')}/ledgerlens-store-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Version:
    """A state of a table: for each partition folder, the batches that hold its rows."""

    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)

    def only(self, parts: list[str]) -> dict[str, list[str]]:
        return {part: self.parts[part] for part in parts if part in self.parts}


def _matches(left: str, right: str, columns: list[str]) -> Column:
    """Equality of ``columns`` between two aliases, nulls being equal."""
    condition = F.lit(True)
    for column in columns:
        condition = condition & F.col(f"{left}.{column}").eqNullSafe(F.col(f"{right}.{column}"))
    return condition


class TableStore:
    """The decoded tables under one root folder (local path or any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_versions: dict[str, list[int]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ---- reading ----------------------------------------------------------------------

    def version(self, name: str) -> Version:
        """The latest committed state of ``name``."""
        fs, folder = hadoop_fs(self.spark, f"{self.path(name)}/_versions")
        if not fs.exists(folder):
            return Version()
        numbers = [int(file.getPath().getName().removesuffix(".json")) for file in fs.listStatus(folder)]
        if not numbers:
            return Version()
        lines = fs.open(hadoop_fs(self.spark, self._version_file(name, max(numbers)))[1])
        try:
            state = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(lines, "UTF-8"))
        finally:
            lines.close()
        for batch in state["committed"]:
            self._publish(name, batch)
        return Version(max(numbers), state["parts"])

    def read(self, name: str) -> DataFrame:
        """The stored rows of ``name`` (empty with the fixed schema when never written)."""
        return self._rows(name, self.version(name).parts)

    def _rows(self, name: str, parts: dict[str, list[str]]) -> DataFrame:
        schema, path = TABLE_SCHEMAS[name], self.path(name)
        folders = [f"{path}/{batch}/{part}" for part, batches in parts.items() for batch in batches]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())

    def stream(self, name: str) -> DataFrame:
        """The rows added to ``name`` from now on (and those already there), each exactly once, as a stream.

        Rows that ``merge`` replaces are not new, so only tables whose rows never change are streamed.
        """
        fs, folder = hadoop_fs(self.spark, f"{self.path(name)}/kind=new")
        fs.mkdirs(folder)
        schema = TABLE_SCHEMAS[name]
        return (self.spark.readStream.schema(S.T.StructType([*schema, S.T.StructField("batch", S.T.StringType())]))
                .option("maxFileAge", "36500d")
                .parquet(folder.toString()).select(*schema.fieldNames()))

    # ---- committing -------------------------------------------------------------------

    def _version_file(self, name: str, number: int) -> str:
        return f"{self.path(name)}/_versions/{number:012d}.json"

    def _staged(self, name: str, batch: str) -> str:
        return f"{self.path(name)}/_staging/{batch}"

    def _stage(self, df: DataFrame, name: str, kind: str, gather: bool = True) -> tuple[str, list[str]]:
        """Write rows to staging; their batch and its partition folders.

        Rows are gathered by partition first, large partitions in several tasks: otherwise every task writes a small
        file to every partition, and their number is the product of both. ``gather=False`` keeps the tasks of ``df``.
        """
        batch, columns = f"kind={kind}/batch={uuid.uuid4().hex}", PARTITION_COLUMNS[name]
        staged = self._staged(name, batch)
        rows = df.select(*TABLE_SCHEMAS[name].fieldNames())
        if gather and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            rows = rows.hint("rebalance", *map(F.col, columns))
        elif gather:  # as in streams that keep state
            rows = rows.repartition(*columns)
        rows.write.partitionBy(*columns).parquet(staged)
        fs, folders = hadoop_fs(self.spark, staged + "/*=*" * len(columns))
        return batch, ["/".join(found.getPath().toString().split("/")[-len(columns):]) for found in fs.globStatus(folders)]

    def _discard(self, name: str, *batches: str) -> None:
        """Remove batches that this store staged and did not commit."""
        for batch in batches:
            fs, staged = hadoop_fs(self.spark, self._staged(name, batch))
            fs.delete(staged, True)

    def _publish(self, name: str, batch: str) -> None:
        """Move a committed batch out of staging, unless that has been done."""
        fs, staged = hadoop_fs(self.spark, self._staged(name, batch))
        if fs.exists(staged):
            target = hadoop_fs(self.spark, f"{self.path(name)}/{batch}")[1]
            fs.mkdirs(target.getParent())
            with _creating:
                if fs.exists(staged):
                    fs.rename(staged, target)

    def _commit(self, name: str, after: Version, parts: dict[str, list[str]], batches: list[str]) -> bool:
        """Make ``parts`` the version that follows ``after``; False if another writer made that version."""
        number = after.number + 1
        fs, draft = hadoop_fs(self.spark, f"{self._staged(name, uuid.uuid4().hex)}.json")
        version = hadoop_fs(self.spark, self._version_file(name, number))[1]
        text = fs.create(draft)
        text.write(bytearray(json.dumps({"parts": parts, "committed": batches}).encode()))
        text.close()
        fs.mkdirs(version.getParent())
        with _creating:
            created = not fs.exists(version) and fs.rename(draft, version)
        if not created:
            fs.delete(draft, False)
            return False
        for batch in batches:
            self._publish(name, batch)
        own = self._own_versions.setdefault(name, [])
        own.append(number)
        while own[0] <= number - _VERSIONS_KEPT:
            fs.delete(hadoop_fs(self.spark, self._version_file(name, own.pop(0)))[1], False)
        return True

    # ---- writing ----------------------------------------------------------------------

    def _parts_of(self, df: DataFrame, name: str) -> list[str]:
        columns = PARTITION_COLUMNS[name]
        return ["/".join(f"{c}={_NO_VALUE if v is None else v}" for c, v in zip(columns, row))
                for row in df.select(*columns).distinct().collect()]

    def new_rows(self, df: DataFrame, name: str, version: Version | None = None) -> DataFrame:
        """The rows of ``df`` whose key is not stored yet (reads only the keys of the partitions they touch)."""
        version, keys = version or self.version(name), TABLE_KEYS[name]
        stored = self._rows(name, version.only(self._parts_of(df, name)) if version.parts else {}).select(*keys)
        return df.alias("n").join(stored.alias("s"), _matches("n", "s", keys), "left_anti")

    def _until_committed(self, df: DataFrame, name: str, attempt: Callable[[DataFrame, str], bool]) -> None:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            while not attempt(df, name):
                pass
        finally:
            df.unpersist()

    def append_new(self, df: DataFrame, name: str) -> None:
        """Append the rows of ``df`` whose key is not stored yet (``df`` must be free of duplicate keys)."""
        self._until_committed(df, name, self._append)

    def _append(self, df: DataFrame, name: str) -> bool:
        seen = self.version(name)
        batch, parts = self._stage(self.new_rows(df, name, seen), name, "new")
        while parts:
            latest = self.version(name)
            others = {part: [b for b in batches if b not in seen.parts.get(part, [])]
                      for part, batches in latest.only(parts).items()}
            if any(others.values()) and self._share_keys(name, batch, others):
                self._discard(name, batch)
                return False
            seen = latest
            if self._commit(name, latest, latest.parts | {
                    part: [*latest.parts.get(part, []), batch] for part in parts}, [batch]):
                return True
        self._discard(name, batch)
        return True

    def _share_keys(self, name: str, staged: str, stored: dict[str, list[str]]) -> bool:
        own = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._staged(name, staged)).alias("n")
        return not own.join(self._rows(name, stored).alias("s"), _matches("n", "s", TABLE_KEYS[name]), "left_semi").isEmpty()

    def merge(self, df: DataFrame, name: str) -> None:
        """Upsert ``df`` (free of duplicate keys) on the table key.

        New rows are appended. Only partitions with a changed row are rewritten; merging rows that are
        already stored writes nothing.
        """
        self._until_committed(df, name, self._merge)

    def _merge(self, df: DataFrame, name: str) -> bool:
        keys, columns = TABLE_KEYS[name], TABLE_SCHEMAS[name].fieldNames()
        seen = self.version(name)
        if not seen.parts:
            return self._append(df, name)
        touched = self._parts_of(df, name)
        stored = self._rows(name, seen.only(touched)).withColumn("stored", F.lit(True))
        compared = (df.select(*columns).alias("n").join(stored.alias("s"), _matches("n", "s", keys), "left")
                    .where(F.col("stored").isNull() | ~_matches("n", "s", columns)).select("n.*", "stored")).persist()
        try:
            added, new_parts = self._stage(compared.where("stored IS NULL"), name, "new")
            changed = compared.where("stored").select(*columns)
            old_parts = self._parts_of(changed, name)
            parts, batches = {part: list(seen.parts.get(part, [])) for part in {*new_parts, *old_parts}}, [added]
            if old_parts:
                kept = self._rows(name, seen.only(old_parts)).alias("s").join(
                    changed.alias("n"), _matches("n", "s", keys), "left_anti")
                rewritten, _ = self._stage(kept.unionByName(changed), name, "rewritten")
                parts |= {part: [rewritten] for part in old_parts}
                batches.append(rewritten)
        finally:
            compared.unpersist()
        for part in new_parts:
            parts[part].append(added)
        return self._replace(name, seen, parts, batches)

    def _replace(self, name: str, seen: Version, parts: dict[str, list[str]], batches: list[str]) -> bool:
        """Commit new batch lists for ``parts``, unless one of these partitions changed since ``seen``."""
        while parts:
            latest = self.version(name)
            if latest.only(list(parts)) != seen.only(list(parts)):
                break
            if self._commit(name, latest, latest.parts | parts, batches):
                return True
        self._discard(name, *batches)
        return not parts

    def compact(self, name: str, most_batches: int = 1) -> None:
        """Rewrite every partition that consists of more than ``most_batches`` batches as one, in large files.

        Partitions are committed one by one; one that another writer changes meanwhile is left for the next time.
        """
        for part, batches in self.version(name).parts.items():
            if len(batches) > most_batches:
                seen = self.version(name)
                sizes = [fs.getContentSummary(folder).getLength() for fs, folder in (
                    hadoop_fs(self.spark, f"{self.path(name)}/{batch}/{part}") for batch in seen.parts[part])]
                files = 1 + sum(sizes) // _FILE_BYTES
                rewritten, _ = self._stage(self._rows(name, seen.only([part])).coalesce(files), name, "rewritten", gather=False)
                self._replace(name, seen, {part: [rewritten]}, [rewritten])
