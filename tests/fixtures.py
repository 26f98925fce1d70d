"""A small hand-made landing: six transfers and four transactions among five wallets A..E.

Addresses are made up for the tests (one letter repeated 40 times) and land in upper case;
decoys cover other contracts, other events, four-topic Transfers and malformed data.
"""

from __future__ import annotations

import os
from decimal import Decimal

from ledgerlens import schemas
from ledgerlens.constants import TRANSFER_TOPIC, USDT_CONTRACT

ADDR = {k: "0x" + k * 40 for k in "abcde"}
SHOWN = {k: "0x" + k.upper() * 40 for k in "abcde"}

# (name, block, log_index, from, to, amount)
TRANSFERS = [
    ("t1", 100, 0, "a", "b", Decimal("120000")),
    ("t2", 100, 1, "a", "c", Decimal("50000")),
    ("t3", 101, 0, "b", "d", Decimal("70000")),
    ("t4", 99, 0, "b", "a", Decimal("49999.999999")),
    ("t5", 102, 0, "a", "a", Decimal("10")),
    ("t6", 102, 1, "d", "e", Decimal("0")),
]
# (name, block, tx_index, from, to, value wei, gas price wei)
TRANSACTIONS = [
    ("x1", 100, 0, "a", "b", 1_500_000_000_000_000_000, 20_000_000_000),
    ("x2", 100, 1, "a", None, 0, 40_000_000_000),
    ("x3", 101, 0, "c", "a", 20_000_000_000_000_000_000, 90_000_000_000),
    ("x4", 102, 0, "b", "d", 1, 10_500_000_000),
]
BLOCKS = [99, 100, 101, 102]
BASE_TIME = 1_700_000_000


def tx_hash(name: str) -> str:
    return "0x" + name.encode().hex().rjust(64, "0")


def block_hash(n: int) -> str:
    return "0x" + f"{n:064x}"


def word(value: int) -> str:
    return "0x" + f"{value:064x}"


def topic_of(addr_key: str) -> str:
    return "0x" + "0" * 24 + SHOWN[addr_key][2:]


def raw_blocks() -> list[dict]:
    rows = []
    for n in BLOCKS:
        txs = [dict(hash=tx_hash(name).upper().replace("0X", "0x"), **{"from": SHOWN[f]},
                    to=SHOWN[t] if t else None, value=hex(v), gasPrice=hex(g), nonce="0x0",
                    transactionIndex=hex(i), input="0x")
               for name, b, i, f, t, v, g in TRANSACTIONS if b == n]
        rows.append(dict(number=hex(n), hash=block_hash(n), parentHash=block_hash(n - 1),
                         timestamp=hex(BASE_TIME + 12 * (n - 99)), transactions=txs))
    # Block 100 landed again, spelled in upper-case hex.
    again = dict(rows[1])
    again["number"] = "0x" + hex(100)[2:].upper()
    again["transactions"] = [dict(tx, value=tx["value"].upper().replace("0X", "0x")) for tx in again["transactions"]]
    rows.append(again)
    return rows


def raw_logs() -> list[dict]:
    contract = "0xdAC17F958D2ee523a2206206994597C13D831ec7"
    rows = []
    for name, b, li, f, t, amount in TRANSFERS:
        rows.append(dict(blockNumber=hex(b), blockHash=block_hash(b), transactionHash=tx_hash(name),
                         transactionIndex="0x0", logIndex=hex(li), address=contract,
                         topics=[TRANSFER_TOPIC, topic_of(f), topic_of(t)],
                         data=word(int(amount * 10 ** 6))))
    decoy = dict(blockNumber=hex(101), blockHash=block_hash(101), transactionHash=tx_hash("decoy"),
                 transactionIndex="0x0", address=contract, data=word(10 ** 12))
    rows += [
        dict(decoy, logIndex="0x10", address="0x" + "9" * 40,
             topics=[TRANSFER_TOPIC, topic_of("a"), topic_of("b")]),                    # another contract
        dict(decoy, logIndex="0x11", topics=["0x" + "8c" * 32, topic_of("a"), topic_of("b")]),  # Approval-like
        dict(decoy, logIndex="0x12", topics=[TRANSFER_TOPIC, topic_of("a"), topic_of("b"), word(7)]),  # NFT
        dict(decoy, logIndex="0x13", topics=[TRANSFER_TOPIC, topic_of("a")]),           # two topics
    ]
    # The whole log batch of block 100 landed twice.
    rows += [dict(r) for r in rows if r["blockNumber"] == hex(100) and r["address"] == contract
             and len(r["topics"]) == 3]
    return rows


MALFORMED_LOGS = [
    dict(blockNumber=hex(102), blockHash=block_hash(102), transactionHash=tx_hash("bad1"), transactionIndex="0x1",
         logIndex="0x20", address=USDT_CONTRACT, topics=[TRANSFER_TOPIC, topic_of("a"), topic_of("b")], data="0x"),
    dict(blockNumber=hex(102), blockHash=block_hash(102), transactionHash=tx_hash("bad2"), transactionIndex="0x1",
         logIndex="0x21", address=USDT_CONTRACT, topics=[TRANSFER_TOPIC, topic_of("a"), topic_of("b")],
         data="0x12zz"),
    dict(blockNumber=hex(102), blockHash=block_hash(102), transactionHash=tx_hash("bad3"), transactionIndex="0x1",
         logIndex="0x22", address=USDT_CONTRACT, topics=[TRANSFER_TOPIC, topic_of("a"), topic_of("b")],
         data="0x" + "f" * 64),
]

REGISTRY = [(ADDR["a"], "Alpha", "exchange"), (ADDR["b"], "Bravo", None)]


def write_landing(spark, folder: str, blocks=None, logs=None, registry=None) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(raw_blocks() if blocks is None else blocks, schemas.RAW_BLOCK) \
        .write.mode("overwrite").parquet(os.path.join(folder, "chain_blocks.parquet"))
    spark.createDataFrame(raw_logs() if logs is None else logs, schemas.RAW_LOG) \
        .write.mode("overwrite").parquet(os.path.join(folder, "chain_logs.parquet"))
    spark.createDataFrame(REGISTRY if registry is None else registry, schemas.REGISTRY) \
        .write.mode("overwrite").parquet(os.path.join(folder, "entity_registry.parquet"))
    return folder
