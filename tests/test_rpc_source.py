"""The JSON-RPC source: endpoint fallback, response shapes and parallel block-range reads."""

import sys

import pytest
from pyspark import cloudpickle

from ledgerlens.sources.rpc import (
    BlockRange, RpcBatchReader, RpcClient, block_row, log_row, register_rpc_source, rpc_reader, split_range)

# Made up for the test: a three-block chain with one malformed transaction entry and one
# Transfer log per block.
CHAIN = {
    n: {"number": hex(n), "hash": f"0x{n:064x}", "parentHash": f"0x{n - 1:064x}", "timestamp": hex(1700000000 + 12 * n),
        "transactions": [{"hash": f"0x{n:063x}a", "from": "0x" + "1" * 40, "to": None, "value": "0x0",
                          "gasPrice": "0x3b9aca00", "nonce": "0x1", "transactionIndex": "0x0", "input": "0x"},
                         "0xnot-an-object"]}
    for n in (10, 11, 12)}
TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
CONTRACT = "0xdac17f958d2ee523a2206206994597c13d831ec7"


class FakeNode:
    """Made up for the test: "down" endpoints time out, "broken" ones answer with errors,
    "partial" ones drop the last call of a batch, "lagging" ones are a block behind and
    "pruned" ones lack block 11."""

    calls: list = []

    def __init__(self, options=None):
        pass

    def __call__(self, url, request, timeout):
        FakeNode.calls.append(url)
        if "down" in url:
            raise TimeoutError("timed out")
        if isinstance(request, list):
            if "capped" in url and len(request) > 2:
                return {"id": None, "error": {"code": -32600, "message": "batch too large"}}
            answers = [self.answer(url, r) for r in request]
            return answers[:-1] if "partial" in url else answers
        return self.answer(url, request)

    def answer(self, url, request):
        if "broken" in url:
            return {"id": request["id"], "error": {"code": -32000, "message": "header not found"}}
        method, params = request["method"], request["params"]
        if "capped" in url and method == "eth_getLogs" and params[0]["fromBlock"] != params[0]["toBlock"]:
            return {"id": request["id"], "error": {"code": -32005, "message": "query returned more than 10000 results"}}
        if method == "eth_blockNumber":
            return {"id": request["id"], "result": hex(max(CHAIN) - ("lagging" in url))}
        if method == "eth_getBlockByNumber":
            if "pruned" in url and params[0] == "0xb":
                return {"id": request["id"], "result": None}
            return {"id": request["id"], "result": CHAIN.get(int(params[0], 16))}
        q = params[0]
        lo, hi = int(q["fromBlock"], 16), int(q["toBlock"], 16)
        return {"id": request["id"], "result": [
            {"blockNumber": hex(n), "transactionHash": f"0x{n:063x}a", "logIndex": "0x0", "address": CONTRACT,
             "topics": [TOPIC, "0x" + "1" * 64, "0x" + "2" * 64], "data": hex(10**6)}
            for n in CHAIN if lo <= n <= hi]}


ENDPOINTS = ["http://down.invalid", "http://broken.invalid", "http://good.invalid"]


def test_client_falls_back_in_order():
    FakeNode.calls = []
    client = RpcClient(ENDPOINTS, FakeNode())
    assert client.block_number() == 12
    assert FakeNode.calls == ENDPOINTS


def test_client_fails_when_no_endpoint_answers():
    with pytest.raises(ConnectionError, match="down.invalid.*broken.invalid"):
        RpcClient(ENDPOINTS[:2], FakeNode()).block(10)


def test_batch_comes_whole_from_one_endpoint():
    FakeNode.calls = []
    client = RpcClient(["http://partial.invalid"] + ENDPOINTS, FakeNode())
    assert [b and b["number"] for b in client.blocks([9, 10, 11, 12])] == [None, "0xa", "0xb", "0xc"]
    assert FakeNode.calls == ["http://partial.invalid"] + ENDPOINTS
    assert client.blocks([]) == []


def test_log_ranges_are_halved_when_refused_as_too_large():
    FakeNode.calls = []
    logs = RpcClient(["http://capped.invalid"], FakeNode()).logs(9, 12, CONTRACT, TOPIC)
    assert [entry["blockNumber"] for entry in logs] == ["0xa", "0xb", "0xc"]
    assert len(FakeNode.calls) == 7  # 9-12, 9-10, 9, 10, 11-12, 11, 12


def test_block_batches_are_halved_when_refused_as_too_large():
    FakeNode.calls = []
    got = RpcClient(["http://capped.invalid"], FakeNode()).blocks([9, 10, 11, 12, 13])
    assert [b and b["number"] for b in got] == [None, "0xa", "0xb", "0xc", None]
    assert len(FakeNode.calls) == 5  # [9..13] refused, then [9, 10], [11..13] refused, [11], [12, 13]


def test_unreachable_endpoints_fail_without_splitting():
    FakeNode.calls = []
    with pytest.raises(ConnectionError):
        RpcClient(["http://down.invalid"], FakeNode()).logs(9, 12, CONTRACT, TOPIC)
    with pytest.raises(ConnectionError):
        RpcClient(["http://down.invalid"], FakeNode()).blocks([9, 10, 11, 12])
    assert FakeNode.calls == ["http://down.invalid"] * 2


def fetched(kind, endpoints, first=10, last=12, **options):
    reader = RpcBatchReader({"kind": kind, "endpoints": ",".join(endpoints), **options}, FakeNode)
    return [row[0] for row in reader.fetch(BlockRange(first, last))]


def test_no_block_is_skipped():
    assert fetched("blocks", ["http://lagging.invalid", "http://good.invalid"]) == ["0xa", "0xb", "0xc"]
    assert fetched("blocks", ["http://pruned.invalid", "http://good.invalid"]) == ["0xa", "0xb", "0xc"]
    with pytest.raises(ConnectionError, match="no result"):
        fetched("blocks", ["http://pruned.invalid"])
    assert fetched("blocks", ["http://pruned.invalid"], failOnDataLoss="false") == ["0xa", "0xc"]


def test_logs_come_from_endpoints_that_reached_the_range():
    FakeNode.calls = []
    assert len(fetched("logs", ["http://lagging.invalid", "http://good.invalid"])) == 3
    assert FakeNode.calls[-1] == "http://good.invalid"
    for kind in ("blocks", "logs"):
        with pytest.raises(ConnectionError, match="no endpoint has reached block 12"):
            fetched(kind, ["http://lagging.invalid", "http://down.invalid"])


def test_rows_keep_odd_entries():
    row = block_row(CHAIN[10])
    assert row[0] == "0xa" and row[4][0][2] is None and row[4][1] is None
    assert block_row({"number": "0x1"})[4] is None
    assert log_row({"topics": None, "data": "0x"})[6:] == (None, "0x")


def test_split_range_covers_every_block_once():
    parts = split_range(5, 17, 4)
    assert [(p.first, p.last) for p in parts] == [(5, 8), (9, 12), (13, 16), (17, 17)]
    assert split_range(5, 4, 4) == []


def test_batch_read_in_parallel_ranges(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    register_rpc_source(spark, FakeNode)
    blocks = rpc_reader(spark, "blocks", ENDPOINTS, fromBlock=10, blocksPerPartition=2, batchSize=1).load()
    assert blocks.rdd.getNumPartitions() == 2
    assert sorted(r.number for r in blocks.collect()) == ["0xa", "0xb", "0xc"]
    logs = rpc_reader(spark, "logs", ENDPOINTS, fromBlock=10, toBlock=11).load()
    assert sorted(r.blockNumber for r in logs.collect()) == ["0xa", "0xb"]
