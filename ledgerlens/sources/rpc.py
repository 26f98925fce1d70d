"""Blocks and Transfer logs fetched from Ethereum JSON-RPC endpoints, as a Spark data source.

``RpcSource`` is a Python data source for batch (``spark.read``) and streaming
(``spark.readStream``) reads, registered as ``ledgerlens_rpc_blocks`` and ``ledgerlens_rpc_logs``.
A read covers a range of block numbers split into ``InputPartition`` ranges of
``blocksPerPartition`` blocks, so executors fetch in parallel:
``eth_getBlockByNumber(n, true)`` per block, sent as JSON-RPC batches of ``batchSize`` calls,
for ``kind=blocks``; one ``eth_getLogs`` per range for ``kind=logs``. A batch or a log range
that endpoints answer but refuse as too large is halved and asked again. Rows come out in the landed JSON-RPC shape (``schemas.RAW_BLOCK`` /
``schemas.RAW_LOG``), so they go through the same decoders and quarantine as landed files.

Every call tries the ``endpoints`` in order with a ``timeout`` per attempt; the first endpoint
that answers wins, so a node that goes down mid-run is skipped on the next call. Ranges are read
only from endpoints that have reached their last block, and a block that none has fails the task, unless ``failOnDataLoss`` is false. A stream
starts at the chain head (or ``startBlock``), and each micro-batch covers the blocks produced
since the last one; the offset is a block number, so a restart resumes after the last
committed block.

The transport is pluggable: ``register_rpc_source(spark, factory)`` binds a factory that
receives the read options and returns ``transport(url, request, timeout) -> response``, where
a request is one JSON-RPC call or a list of them (a batch). The default posts over HTTP.
"""

from __future__ import annotations

import json
import sys
import urllib.request
from collections.abc import Callable, Iterator, Mapping

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from ledgerlens.constants import TRANSFER_TOPIC, USDT_CONTRACT
from ledgerlens.schemas import RAW_BLOCK, RAW_LOG

SOURCE_NAME = "ledgerlens_rpc"
DEFAULT_TIMEOUT = 10.0
DEFAULT_BLOCKS_PER_PARTITION = 16
# Blocks requested per JSON-RPC batch; many public endpoints cap batches at a few dozen calls.
DEFAULT_BATCH_SIZE = 16

Transport = Callable[[str, dict | list, float], dict | list]

# Ship this module's code with the source, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HttpTransport:
    """Posts one JSON-RPC request (or batch) to ``url`` and returns the decoded response."""

    def __init__(self, options: Mapping[str, str] | None = None):
        self.options = options or {}

    def __call__(self, url: str, request: dict, timeout: float) -> dict:
        body = json.dumps(request).encode()
        req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return json.loads(resp.read().decode())


class RpcUnavailable(ConnectionError):
    """No endpoint answered a call; ``answered`` tells whether some endpoint replied with an
    error (as nodes do for a log query over their result cap) rather than not at all."""

    def __init__(self, message: str, answered: bool):
        super().__init__(message)
        self.answered = answered


class NotFound(RpcUnavailable):
    """Every endpoint answered, and none has what was asked for."""


class RpcClient:
    """JSON-RPC calls with fallback across an ordered list of endpoints."""

    def __init__(self, endpoints: list[str], transport: Transport, timeout: float = DEFAULT_TIMEOUT):
        if not endpoints:
            raise ValueError("at least one endpoint is needed")
        self.endpoints = endpoints
        self.transport = transport
        self.timeout = timeout

    def reached(self, number: int) -> RpcClient:
        """A client of the endpoints that already have block ``number``; those behind would answer
        with missing blocks or too few logs."""
        ready, errors = [], []
        for url in self.endpoints:
            try:
                head = RpcClient([url], self.transport, self.timeout).block_number()
            except Exception as exc:  # unreachable, refused or not a number: leave it out
                errors.append(str(exc))
                continue
            if head >= number:
                ready.append(url)
            else:
                errors.append(f"{url}: at block {head}")
        if not ready:
            raise RpcUnavailable(f"no endpoint has reached block {number}: " + "; ".join(errors), False)
        return RpcClient(ready, self.transport, self.timeout)

    def call(self, method: str, params: list, required: bool = False):
        """The first endpoint's result; with ``required``, a null result counts as no answer."""
        request = {"jsonrpc": "2.0", "id": 1, "method": method, "params": params}
        errors, answered, empty = [], False, 0
        for url in self.endpoints:
            try:
                response = self.transport(url, request, self.timeout)
            except Exception as exc:  # unreachable, timed out or refused: try the next one
                errors.append(f"{url}: {exc}")
                continue
            if response.get("error"):
                answered = True
                errors.append(f"{url}: {response['error']}")
                continue
            if required and response.get("result") is None:
                answered, empty = True, empty + 1
                errors.append(f"{url}: no result")
                continue
            return response.get("result")
        if empty == len(self.endpoints):
            raise NotFound(f"no endpoint has a result of {method} for {params}: " + "; ".join(errors), answered)
        raise RpcUnavailable(f"no endpoint answered {method}: " + "; ".join(errors), answered)

    def call_batch(self, method: str, params_list: list[list]) -> list:
        """One JSON-RPC batch of ``method`` calls; results in the order of ``params_list``.

        An endpoint whose answer misses an item or carries an error for one is skipped as a
        whole, so the results always come from one endpoint."""
        if not params_list:
            return []
        requests = [{"jsonrpc": "2.0", "id": i, "method": method, "params": p} for i, p in enumerate(params_list)]
        errors, answered = [], False
        for url in self.endpoints:
            try:
                responses = self.transport(url, requests, self.timeout)
            except Exception as exc:  # unreachable, timed out or refused: try the next one
                errors.append(f"{url}: {exc}")
                continue
            answered = True
            by_id = {r.get("id"): r for r in responses} if isinstance(responses, list) else {}
            failed = [i for i in range(len(requests)) if i not in by_id or by_id[i].get("error")]
            if failed:
                errors.append(f"{url}: {len(failed)} of {len(requests)} calls failed")
                continue
            return [by_id[i].get("result") for i in range(len(requests))]
        raise RpcUnavailable(f"no endpoint answered a batch of {method}: " + "; ".join(errors), answered)

    def block_number(self) -> int:
        return int(self.call("eth_blockNumber", []), 16)

    def blocks(self, numbers: list[int]) -> list[dict | None]:
        """The blocks ``numbers`` in one batch; a batch the endpoints answer but refuse (nodes cap
        batch sizes) is halved and each half asked again, down to a single block."""
        try:
            return self.call_batch("eth_getBlockByNumber", [[hex(n), True] for n in numbers])
        except RpcUnavailable as exc:
            if len(numbers) <= 1 or not exc.answered:
                raise
        mid = len(numbers) // 2
        return self.blocks(numbers[:mid]) + self.blocks(numbers[mid:])

    def block(self, number: int) -> dict:
        """Block ``number`` from the first endpoint that has it; an error if none does."""
        return self.call("eth_getBlockByNumber", [hex(number), True], required=True)

    def logs(self, first: int, last: int, address: str, topic: str) -> list[dict]:
        """``eth_getLogs`` over blocks ``first`` to ``last``. When endpoints answer the range with an
        error (nodes cap the results of one call), it is halved and each half asked again, down
        to a single block; when none answers at all, the error is raised at once."""
        query = {"fromBlock": hex(first), "toBlock": hex(last), "address": address, "topics": [topic]}
        try:
            return self.call("eth_getLogs", [query]) or []
        except RpcUnavailable as exc:
            if first == last or not exc.answered:
                raise
        mid = (first + last) // 2
        return self.logs(first, mid, address, topic) + self.logs(mid + 1, last, address, topic)


def _text(value) -> str | None:
    return None if value is None else str(value)


def block_row(block: dict) -> tuple:
    """A ``eth_getBlockByNumber`` result as a ``RAW_BLOCK`` row."""
    txs = block.get("transactions")
    rows = None if txs is None else [
        tuple(_text(tx.get(f.name)) for f in RAW_BLOCK["transactions"].dataType.elementType.fields)
        if isinstance(tx, dict) else None
        for tx in txs]
    return (_text(block.get("number")), _text(block.get("hash")), _text(block.get("parentHash")),
            _text(block.get("timestamp")), rows)


def log_row(log: dict) -> tuple:
    """An ``eth_getLogs`` entry as a ``RAW_LOG`` row."""
    topics = log.get("topics")
    return tuple(
        ([_text(t) for t in topics] if topics is not None else None) if f.name == "topics" else _text(log.get(f.name))
        for f in RAW_LOG.fields)


class BlockRange(InputPartition):
    """Blocks ``first`` to ``last`` inclusive."""

    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


def split_range(first: int, last: int, size: int) -> list[BlockRange]:
    return [BlockRange(lo, min(lo + size - 1, last)) for lo in range(first, last + 1, size)]


class _RangeReading:
    """Shared by the batch and stream readers: options, client and per-range fetch."""

    def __init__(self, options: Mapping[str, str], transport_factory: Callable[[Mapping[str, str]], Transport]):
        # Spark hands options over with lower-cased keys; look every key up in lower case.
        self.options = {k.lower(): v for k, v in options.items()}
        self.kind = self.options.get("kind", "blocks").lower()
        if self.kind not in ("blocks", "logs"):
            raise ValueError(f"kind must be blocks or logs, not {self.kind}")
        self.endpoints = [u.strip() for u in self.options.get("endpoints", "").split(",") if u.strip()]
        self.timeout = float(self.options.get("timeout", DEFAULT_TIMEOUT))
        self.per_partition = int(self.options.get("blocksperpartition", DEFAULT_BLOCKS_PER_PARTITION))
        self.batch_size = int(self.options.get("batchsize", DEFAULT_BATCH_SIZE))
        self.address = self.options.get("address", USDT_CONTRACT)
        self.topic = self.options.get("topic", TRANSFER_TOPIC)
        self.fail_on_data_loss = self.options.get("failondataloss", "true").lower() != "false"
        self.transport_factory = transport_factory

    def client(self) -> RpcClient:
        return RpcClient(self.endpoints, self.transport_factory(self.options), self.timeout)

    def fetch(self, part: BlockRange) -> Iterator[tuple]:
        client = self.client().reached(part.last)
        if self.kind == "logs":
            for log in client.logs(part.first, part.last, self.address, self.topic):
                yield log_row(log)
            return
        for lo in range(part.first, part.last + 1, self.batch_size):
            numbers = list(range(lo, min(lo + self.batch_size - 1, part.last) + 1))
            for number, block in zip(numbers, client.blocks(numbers)):
                # The offset moves past this range, so a missing block is asked of every endpoint.
                try:
                    yield block_row(client.block(number) if block is None else block)
                except NotFound:
                    if self.fail_on_data_loss:
                        raise


class RpcBatchReader(_RangeReading, DataSourceReader):
    """Blocks ``fromBlock`` to ``toBlock`` (the head when unset), one partition per range."""

    def partitions(self) -> list[BlockRange]:
        first = int(self.options["fromblock"])
        last = int(self.options["toblock"]) if "toblock" in self.options else self.client().block_number()
        return split_range(first, last, self.per_partition)

    def read(self, partition: BlockRange) -> Iterator[tuple]:
        return self.fetch(partition)


class RpcStreamReader(_RangeReading, DataSourceStreamReader):
    """New blocks as they are produced; the offset is the last block number covered."""

    def initialOffset(self) -> dict:
        if "startblock" in self.options:
            return {"block": int(self.options["startblock"]) - 1}
        return {"block": self.client().block_number() - 1}

    def latestOffset(self) -> dict:
        return {"block": self.client().block_number()}

    def partitions(self, start: dict, end: dict) -> list[BlockRange]:
        return split_range(int(start["block"]) + 1, int(end["block"]), self.per_partition)

    def read(self, partition: BlockRange) -> Iterator[tuple]:
        return self.fetch(partition)

    def commit(self, end: dict) -> None:
        pass  # nothing to release: the node keeps every block


class RpcSource(DataSource):
    """``spark.read.format("ledgerlens_rpc_blocks")`` (or ``_logs``) and the same with
    ``spark.readStream``; see the module notes."""

    kind = "blocks"
    transport_factory: Callable[[Mapping[str, str]], Transport] = HttpTransport

    @classmethod
    def name(cls) -> str:
        return source_name(cls.kind)

    def schema(self):
        return RAW_LOG if self.kind == "logs" else RAW_BLOCK

    def _options(self) -> dict:
        return {**self.options, "kind": self.kind}

    def reader(self, schema) -> RpcBatchReader:
        return RpcBatchReader(self._options(), type(self).transport_factory)

    def streamReader(self, schema) -> RpcStreamReader:
        return RpcStreamReader(self._options(), type(self).transport_factory)


def source_name(kind: str) -> str:
    return f"{SOURCE_NAME}_{kind}"


def rpc_source_class(kind: str, transport_factory: Callable[[Mapping[str, str]], Transport] | None = None
                     ) -> type[RpcSource]:
    """``RpcSource`` for ``kind`` (blocks or logs) bound to a transport factory (HTTP when None)."""
    attrs = {"kind": kind}
    if transport_factory is not None:
        attrs["transport_factory"] = staticmethod(transport_factory)
    return type(f"Rpc{kind.title()}Source", (RpcSource,), attrs)


def register_rpc_source(spark, transport_factory: Callable[[Mapping[str, str]], Transport] | None = None
                        ) -> list[str]:
    """Register the block and the log source with the session, bound to ``transport_factory``.

    Each kind is its own registration, so a block stream and a log stream running side by side
    share no source state."""
    names = []
    for kind in ("blocks", "logs"):
        spark.dataSource.register(rpc_source_class(kind, transport_factory))
        names.append(source_name(kind))
    return names


def rpc_reader(spark, kind: str, endpoints: list[str], stream: bool = False, **options) -> object:
    """A configured ``DataFrameReader`` (or ``DataStreamReader``) for ``kind`` blocks or logs."""
    reader = (spark.readStream if stream else spark.read).format(source_name(kind))
    reader = reader.option("endpoints", ",".join(endpoints))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader
