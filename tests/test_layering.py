"""Layering patterns and settlement against plain Python over the same rows."""

from collections import defaultdict
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import jobs
from ledgerlens.plans.chain import ChainData

from .conftest import sf_dir

FOLDERS = ["sf0.01", "odd"]
MADE_UP = "made up"


@pytest.fixture(scope="module", params=[*FOLDERS, MADE_UP])
def history(request, spark):
    """Transfers with the known addresses: those of a data folder, or a dense graph made up for the test."""
    columns = ["block_number", "log_index", "tx_hash", "from_address", "to_address", "amount"]
    if request.param == MADE_UP:
        wallets = [f"w{n:02}" for n in range(40)]
        rows = [(n // 3 * 40_000, n % 3, f"h{n}", wallets[n * n % 37 % (4 + n // 6)], wallets[(n * 7 + n // 5) % (5 + n // 6)],
                 Decimal(1000 - n * 3 % 400)) for n in range(200)]
        # A chain of 21 new wallets, each keeping a little.
        rows += [(10_000_000 + n, 0, f"c{n}", f"p{n}", f"p{n + 1}", Decimal(900 - n)) for n in range(21)]
        transfers = spark.createDataFrame(rows, "block_number long, log_index int, tx_hash string, from_address string, "
                                                "to_address string, amount decimal(38,6)")
        addresses = spark.createDataFrame([("w03", "Mix", "mixer"), ("w05", "Ex", "exchange"), ("w06", "Ex", "exchange"),
                                           ("w07", "Other", "exchange")], "address string, entity string, category string")
        registry = spark.createDataFrame([("w09",)], "address string")
    else:
        data = ChainData(spark, sf_dir(request.param))
        transfers, addresses, registry = data.whole_history, data.landed("entity_addresses"), data.registry_table
    transfers = transfers.select(*columns).cache()
    rows = sorted((tuple(r) for r in transfers.collect()), key=lambda r: r[:2])
    return transfers, addresses, registry, rows


def between_wallets(rows):
    return [r for r in rows if r[3] != r[4]]


def receipts_of(data):
    """(block, failed, gas, fee in wei) by transaction; of differing copies the smallest."""
    found = {}
    for r in data.landed("chain_receipts").collect():
        block, status, gas, price = (int(v, 16) for v in (r.blockNumber, r.status, r.gasUsed, r.effectiveGasPrice))
        found.setdefault(r.transactionHash.lower(), set()).add((block, status == 0, gas, gas * price))
    return {tx: min(copies) for tx, copies in found.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_ether_ledger(spark, folder):
    data = ChainData(spark, sf_dir(folder))
    receipts, want = receipts_of(data), defaultdict(lambda: [Decimal(0)] * 3 + [0, 0])
    with localcontext(prec=60):
        for tx in data.transactions.collect():
            receipt, payer = receipts.get(tx.tx_hash), want[tx.from_address]
            value = tx.value_eth if receipt and not receipt[1] else 0
            payer[1] += value
            if tx.to_address is not None:
                want[tx.to_address][0] += value
            if receipt:
                payer[2] += Decimal(receipt[3]).scaleb(-18)
                payer[3] += receipt[1]
            else:
                payer[4] += 1
        expected = {(address, i, o, fee, i - o - fee, failed, open_) for address, (i, o, fee, failed, open_) in want.items()
                    if address is not None}
    assert {tuple(r) for r in jobs.ether_ledger(spark, sf_dir(folder)).collect()} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_block_fee_market(spark, folder):
    data = ChainData(spark, sf_dir(folder))
    paid, headers, want = defaultdict(list), defaultdict(set), {}
    for block, *receipt in receipts_of(data).values():
        paid[block].append(receipt)
    for h in data.landed("chain_headers").collect():
        headers[int(h.number, 16)].add(tuple(int(v, 16) for v in (h.baseFeePerGas, h.gasUsed, h.gasLimit)))
    ether = lambda wei: Decimal(wei).scaleb(-18)
    with localcontext(prec=60):
        for number, copies in headers.items():
            (base, used, limit), own = min(copies), paid[number]
            fees = sum(fee for _, _, fee in own)
            want[number] = (Decimal(base).scaleb(-9), used, used / limit, ether(base * used), len(own),
                            sum(failed for failed, *_ in own), ether(fees), ether(fees - sum(base * gas for _, gas, _ in own)),
                            pytest.approx(float(ether(fees)) / len(own)) if own else None)
    assert {r[0]: tuple(r)[1:] for r in jobs.block_fee_market(spark, sf_dir(folder)).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_contract_method_gas(spark, folder):
    data, calls, want = ChainData(spark, sf_dir(folder)), {}, defaultdict(list)
    receipts = receipts_of(data)
    for tx in data.blocks.select(F.inline("transactions")).collect():
        if tx.to is not None and tx.hash is not None and len(tx.input or "") >= 10:
            calls.setdefault(tx.hash.lower(), set()).add(
                (tx.to.lower(), tx.input[:10].lower(), tx["from"].lower() if tx["from"] else None))
    for tx_hash, copies in calls.items():
        if tx_hash in receipts:
            contract, method, caller = min(copies, key=lambda c: tuple((v is not None, v) for v in c))
            want[contract, method].append((caller, *receipts[tx_hash][1:]))
    total = sum(r[2] for r in receipts.values())
    got = {(r.contract_address, r.method): tuple(r)[3:] for r in jobs.contract_method_gas(spark, sf_dir(folder)).collect()}
    assert got == {key: (len(own), sum(c[1] for c in own), len({c[0] for c in own} - {None}), sum(c[2] for c in own),
                         Decimal(sum(c[3] for c in own)).scaleb(-18), pytest.approx(sum(c[2] for c in own) / total))
                   for key, own in want.items()}
