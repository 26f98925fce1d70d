"""Jobs without a SQL definition, checked against brute-force Python over the same decoded rows."""

import bisect
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from ledgerlens.constants import EXCHANGE_HOT_WALLET, TRANSFER_TOPIC, USDT_CONTRACT
from ledgerlens.functions.checksum import checksum_addresses, keccak256
from ledgerlens.functions.formatting import usd_text
from ledgerlens.operators import decode
from ledgerlens.plans import jobs
from ledgerlens.schemas import RAW_LOG

from .conftest import sf_dir


def transfer_rows(spark, folder):
    return [r.asDict() for r in jobs.decoded_token_transfers(spark, sf_dir(folder)).collect()]


def brute_reachability(rows, source, max_hops):
    out_edges = defaultdict(list)
    for r in rows:
        out_edges[r["from_address"]].append((r["block_number"], r["to_address"]))
    best = {}  # address -> (min_hops, first_reach_block)
    # Enumerate time-respecting paths by depth, keeping per (address, depth) the earliest arrival;
    # an arrival at depth d with block b dominates later arrivals at the same depth.
    frontier = {source: -1}
    for depth in range(1, max_hops + 1):
        nxt = {}
        for addr, arrived in frontier.items():
            for blk, dst in out_edges.get(addr, []):
                if blk >= arrived and (dst not in nxt or blk < nxt[dst]):
                    nxt[dst] = blk
        for dst, blk in nxt.items():
            if dst == source:
                continue
            hops, first = best.get(dst, (depth, blk))
            best[dst] = (min(hops, depth), min(first, blk))
        nxt[source] = -1
        frontier = nxt
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_multi_hop_reachability_matches_path_search(spark, folder):
    rows = transfer_rows(spark, folder)
    expected = brute_reachability(rows, EXCHANGE_HOT_WALLET, 6)
    got = {r.address: (r.min_hops, r.first_reach_block)
           for r in jobs.multi_hop_reachability(spark, sf_dir(folder)).collect()}
    assert len(expected) > 0
    assert got == expected


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        for a in (r["from_address"], r["to_address"]):
            parent.setdefault(a, a)
    for r in rows:
        a, b = find(r["from_address"]), find(r["to_address"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    out = {}
    for group in members.values():
        cid = min(group)
        for a in group:
            out[a] = (cid, len(group))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wallet_clusters_match_union_find(spark, folder):
    expected = union_find_clusters(transfer_rows(spark, folder))
    got = {r.address: (r.cluster_id, r.cluster_size) for r in jobs.wallet_clusters(spark, sf_dir(folder)).collect()}
    assert got == expected


def test_keccak_and_checksum_vectors():
    assert keccak256(b"Transfer(address,address,uint256)").hex() == \
        "ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
    import pandas as pd
    got = checksum_addresses(pd.Series(["0xdac17f958d2ee523a2206206994597c13d831ec7",
                                        "0xac54d27dd345e13f5a923659c43eaf3464471630"])).tolist()
    assert got == ["0xdAC17F958D2ee523a2206206994597C13D831ec7", "0xAC54D27dD345e13f5a923659C43EAf3464471630"]


def test_address_checksums_cover_every_address(spark):
    folder = sf_dir("sf0.01")
    got = jobs.address_checksums(spark, folder).collect()
    addresses = {a for r in jobs.decoded_transactions(spark, folder).collect()
                 for a in (r.from_address, r.to_address) if a is not None}
    addresses |= {a for r in jobs.decoded_token_transfers(spark, folder).collect() for a in (r.from_address, r.to_address)}
    assert {r.address for r in got} == addresses
    assert all(r.checksum_address.lower() == r.address for r in got)
    assert any(r.checksum_address != r.address for r in got)


def rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    target = q * n
    slack = 0.01 * n + 1
    return lo <= hi and not (hi < target - slack or lo > target + slack)


def test_quantiles_within_rank_bound(spark):
    folder = sf_dir("sf0.01")
    amounts = [float(r.amount) for r in jobs.decoded_token_transfers(spark, folder).collect()]
    rows = jobs.transfer_size_quantiles_approx(spark, folder).collect()
    assert [r.q for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    assert all(rank_ok(amounts, r.amount, r.q) for r in rows)
    gas = [float(r.gas_price_gwei) for r in jobs.decoded_transactions(spark, folder).collect()]
    rows = jobs.gas_price_quantiles_approx(spark, folder).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    assert all(rank_ok(gas, r.gas_price_gwei, r.q) for r in rows)


def test_active_wallets_estimate_within_five_percent(spark):
    folder = sf_dir("sf0.01")
    exact = jobs.active_wallets(spark, folder).collect()[0].active_wallets
    est = jobs.active_wallets_approx(spark, folder).collect()[0].active_wallets_estimate
    assert abs(est - exact) <= 0.05 * exact


def test_top_senders_approx_within_one_percent(spark):
    folder = sf_dir("sf0.01")
    sums = defaultdict(float)
    for r in jobs.decoded_token_transfers(spark, folder).collect():
        sums[r.from_address] += float(r.amount)
    s10 = sorted(sums.values(), reverse=True)[9]
    rows = jobs.top_senders_approx(spark, folder).collect()
    assert len(rows) == 10
    for r in rows:
        assert sums[r.wallet_address] >= 0.99 * s10
        assert abs(r.total_usdt_sent_estimate - sums[r.wallet_address]) <= 0.01 * sums[r.wallet_address]


def test_two_hop_paths(spark):
    rows = transfer_rows(spark, "sf0.001")
    wallet = EXCHANGE_HOT_WALLET
    onward = defaultdict(list)
    for r in rows:
        onward[r["from_address"]].append(r)
    first = sorted(onward[wallet], key=lambda r: (-r["amount"], r["block_number"], r["log_index"]))
    paths = []
    for one in first:
        seconds = sorted(onward[one["to_address"]], key=lambda r: (-r["amount"], r["block_number"], r["log_index"]))
        paths += [(one["to_address"], one["amount"], two["to_address"], two["amount"]) for two in seconds] or [
            (one["to_address"], one["amount"], None, None)]
    got = jobs.trace_two_hop(spark, sf_dir("sf0.001"), source=wallet, limit=50).collect()
    assert [tuple(r[1:5]) for r in got] == paths[:50]


def test_a_log_with_differing_copies_counts_once(spark, landing_logs):
    logs = landing_logs([("0x64", "0x0", "0xa", "0x" + "0" * 63 + "5"), ("0x64", "0x0", "0xa", "0x" + "0" * 63 + "7"),
                         ("0x64", "0x1", "0xa", "0x"), ("0x64", "0x1", "0xa", "0x" + "0" * 63 + "9"),
                         ("0x64", "0x2", "0xa", "0x")])
    parsed = decode.parse_transfers(logs)
    assert sorted(r.log_index for r in decode.transfers_from_parsed(parsed).collect()) == [0, 1]
    assert [r.record_index for r in decode.transfer_rejects_from_parsed(parsed).collect()] == [2]


@pytest.fixture()
def landing_logs(spark):
    def build(logs):
        topics = [TRANSFER_TOPIC, "0x" + "0" * 24 + "a" * 40, "0x" + "0" * 24 + "b" * 40]
        return spark.createDataFrame(
            [(block, "0xb", tx, "0x0", index, USDT_CONTRACT, topics, data) for block, index, tx, data in logs], RAW_LOG)
    return build


def test_large_sums_keep_their_cents(spark):
    row = spark.sql("SELECT CAST('123456789012345678.91' AS DECIMAL(38,6)) AS x").select(usd_text(F.col("x"))).first()
    assert row[0] == "$123,456,789,012,345,678.91"
