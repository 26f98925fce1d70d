"""Raw node responses, JSON landings with unreadable lines, and dashboard views from stored tables."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.constants import TRANSFER_TOPIC, USDT_CONTRACT
from ledgerlens.plans import jobs
from ledgerlens.plans.chain import ChainData
from ledgerlens.schemas import RPC_RESPONSE
from ledgerlens.sources.responses import judged_responses
from ledgerlens.sources.tables import TableStore

from .conftest import sf_dir
from .fixtures import BLOCKS, raw_blocks, raw_logs


def quantity(text):
    try:
        value = int(text, 16)
        return value if value < 10 ** 38 and text.lower() != "0x" else None
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_responses_are_stored_or_reported(spark, scratch_dir, folder):
    blocks, logs, asked = defaultdict(list), {}, defaultdict(lambda: [False, False, 0])
    for r in ChainData(spark, sf_dir(folder)).landed("rpc_responses").collect():
        report, is_block = asked[int(r.blockNumber, 16)], r.method == "eth_getBlockByNumber"
        try:
            result = json.loads(r.body or "")["result"]
        except (ValueError, KeyError, TypeError):
            result = None
        if not isinstance(result, dict if is_block else list):
            report[2] += 1
            continue
        report[0 if is_block else 1] = True
        if is_block:
            blocks[int(result["number"], 16)].append(result)
        for log in [] if is_block else result:
            if log["address"].lower() == USDT_CONTRACT and log["topics"][0].lower() == TRANSFER_TOPIC and len(log["topics"]) == 3:
                if quantity(log["data"]) is not None:
                    logs[int(log["blockNumber"], 16), int(log["logIndex"], 16)] = quantity(log["data"])
    want = set()
    for number, (block, log, failed) in asked.items():
        kept = min(blocks[number], key=lambda b: b["hash"].lower())["transactions"] if blocks[number] else []
        amounts = [amount for (at, _), amount in logs.items() if at == number]
        want.add((number, block, log, sum(quantity(t["value"]) is not None and quantity(t["gasPrice"]) is not None for t in kept),
                  len(amounts), Decimal(sum(amounts)).scaleb(-6), failed))
    for _ in range(2):
        assert {tuple(r) for r in jobs.ingest_rpc_responses(spark, sf_dir(folder), scratch_dir).collect()} == want
    rejects = TableStore(spark, scratch_dir).read("rejects").where("source = 'response' AND reason <> ''")
    assert rejects.count() == sum(w[-1] for w in want) > 0


@pytest.mark.parametrize("body, defect", [
    ('{"result": []}', None), ('{"result": [], "id": 1}\n', None), ('{"result": []}}', "no JSON"), ('{"result": []} {}', "no JSON"),
    ('{"result": []}, {}', "no JSON"), ('{"result": [1', "no JSON"), ("<html>busy</html>", "no JSON"), ("", "empty"), (None, "empty"),
    ('{"result": null}', "VOID"), ('{"result": {}}', "OBJECT"), ("[1]", "nothing"), ('{"error": {"message": "slow down"}}', "slow down")])
def test_defects_of_responses(spark, body, defect):
    response = spark.createDataFrame([("r", "eth_getLogs", "0x1", body)], RPC_RESPONSE)
    found = judged_responses(response).first().defect
    assert found is None if defect is None else defect in found


def test_json_landings_and_their_unreadable_lines(spark, tmp_path):
    lines = {"chain_blocks": [json.dumps(b) for b in raw_blocks()] + ["{cut off", json.dumps({"number": "0xzz", "hash": "0xAB"})],
             "chain_logs": [json.dumps(log) for log in raw_logs()] + ["<html>"],
             "entity_registry": [json.dumps({"address": "0x" + "a" * 40, "label": "Alpha"})]}
    for name, content in lines.items():
        (tmp_path / f"{name}.json").write_text("\n".join(content))
    assert jobs.overview_kpis(spark, str(tmp_path)).first().tx_count == 4
    assert jobs.top_senders(spark, str(tmp_path)).first().entity_label == "Alpha"
    rejects = {(r.source, r.tx_hash, r.reason) for r in jobs.ingest_rejects(spark, str(tmp_path)).collect()}
    assert rejects == {("block", None, "line is no JSON: {cut off"), ("block", "0xab", "block number cannot be decoded: 0xzz"),
                       ("log", None, "line is no JSON: <html>")}
