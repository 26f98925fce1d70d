"""Decoding of landed blocks and logs into the transactions, token_transfers and rejects tables.

Each decoder shuffles once, and combines re-landed copies map-side before that shuffle, so a
block or log landed many times never sends all its copies to one task: blocks are grouped by
block number (one entry per distinct copy per map task), logs are de-duplicated on the whole
row. Copies differ at most in hex letter case, and every text column is lower-cased before
rows are compared. A record that fails validation is routed to ``rejects`` with a reason
instead of failing the job or silently disappearing, and the other records of its block are
kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.constants import (
    BLOCKS_PER_BUCKET,
    TRANSFER_TOPIC,
    USDT_CONTRACT,
    USDT_DECIMALS,
    USDT_SYMBOL,
)
from ledgerlens.functions.addresses import topic_address
from ledgerlens.functions.hexcodec import hex_quantity_defect, hex_to_long, hex_to_uint, scale_down
from ledgerlens.sources.landed import UNREADABLE

TRANSACTION_COLUMNS = [
    "block_number", "tx_index", "tx_hash", "from_address", "to_address",
    "value_eth", "gas_price_gwei", "block_bucket",
]
TRANSFER_COLUMNS = [
    "block_number", "log_index", "tx_hash", "token_symbol", "from_address", "to_address",
    "amount", "block_bucket",
]
REJECT_COLUMNS = ["source", "block_number", "record_index", "tx_hash", "reason", "block_bucket"]


def block_bucket(block_number: Column) -> Column:
    """Storage partition of a block: block_number div 100000."""
    return F.floor(block_number / F.lit(BLOCKS_PER_BUCKET)).cast("bigint")


TRANSACTION_FIELDS = ("hash", "from", "to", "value", "gasPrice")


def parse_transactions(blocks: DataFrame, texts: tuple[str, ...] = ("hash", "from", "to"),
                       sender: str | None = None) -> DataFrame:
    """One row per transaction of the kept copy of each landed block, decoded, with ``defect``
    NULL when it is valid.

    The kept copy of a block number is the one with the smallest lower-cased hash (every copy
    with that hash, when several share it). Copies are combined before the one shuffle, on
    block number: each transaction's fields are lower-cased, and a ``collect_set`` of
    (hash, transactions) per block is merged map-side, so however many times a block was
    landed, each map task sends one entry per distinct copy. Blocks whose number or hash does
    not decode are left out; ``unreadable_rejects`` lists them. Rows are not de-duplicated within the kept copy.

    Only the hash and addresses in ``texts`` are shuffled, most of a transaction's size; of the others
    nothing is kept but whether they are missing, which makes a transaction malformed. With a ``sender``
    (lower-case), only its transactions are shuffled, and ``tx_index`` counts them alone.
    """
    # Field arrays first, so the scan reads only these nested fields (never ``input``).
    fields = [f for f in TRANSACTION_FIELDS if f != "to" or f in texts]
    zipped = F.arrays_zip(*[F.col("transactions")[f].alias(f) for f in fields])
    if sender is not None:
        zipped = F.filter(zipped, lambda t: F.lower(t["from"]) == F.lit(sender))

    def shuffled(t: Column, name: str) -> Column:
        if name not in fields:
            return F.lit(None).cast("string")
        return F.lower(t[name]) if name in ("value", "gasPrice", *texts) else F.when(t[name].isNotNull(), F.lit(""))

    normalised = F.transform(zipped, lambda t: F.struct(*[shuffled(t, f).alias(f) for f in TRANSACTION_FIELDS]))
    copies = (blocks.select(hex_to_long(F.col("number")).alias("block_number"),
                            F.lower(F.col("hash")).alias("block_hash"), normalised.alias("txs"))
              .where(F.col("block_number").isNotNull() & F.col("block_hash").isNotNull()))
    per_block = copies.groupBy("block_number").agg(
        F.min("block_hash").alias("kept_hash"),
        F.collect_set(F.struct("block_hash", "txs")).alias("copies"))
    landed = per_block.select(
        "block_number", F.explode(F.filter("copies", lambda c: c["block_hash"] == F.col("kept_hash"))).alias("c")
    ).select("block_number", F.col("c.block_hash").alias("block_hash"), F.col("c.txs").alias("txs"))
    exploded = landed.select("block_number", "block_hash", F.posexplode("txs").alias("tx_index", "tx"))
    tx = F.col("tx")
    value_wei = hex_to_uint(tx["value"])
    gas_wei = hex_to_uint(tx["gasPrice"])
    defect = (
        F.when(tx["hash"].isNull(), F.lit("hash is missing"))
        .when(tx["from"].isNull(), F.lit("from is missing"))
        .otherwise(F.coalesce(hex_quantity_defect(tx["value"], "value"),
                              hex_quantity_defect(tx["gasPrice"], "gasPrice")))
    )
    return exploded.select(
        F.col("block_number"),
        F.col("block_hash"),
        F.col("tx_index").cast("int").alias("tx_index"),
        F.lower(tx["hash"]).alias("tx_hash"),
        F.lower(tx["from"]).alias("from_address"),
        F.lower(tx["to"]).alias("to_address"),
        scale_down(value_wei, 18).alias("value_eth"),
        scale_down(gas_wei, 9).alias("gas_price_gwei"),
        block_bucket(F.col("block_number")).alias("block_bucket"),
        defect.alias("defect"),
    )


def is_token_transfer(logs: DataFrame, contract: str = USDT_CONTRACT, topic: str = TRANSFER_TOPIC) -> Column:
    """Logs emitted by the token contract whose first topic is Transfer and that have 3 topics.

    Four-topic Transfers (non-fungible tokens), Approvals and other contracts are ignored.
    """
    return (
        (F.lower(logs["address"]) == F.lit(contract.lower()))
        & (F.lower(F.get(logs["topics"], 0)) == F.lit(topic.lower()))
        & (F.size(logs["topics"]) == 3)
    )


def parse_transfers(
    logs: DataFrame,
    contract: str = USDT_CONTRACT,
    topic: str = TRANSFER_TOPIC,
    symbol: str = USDT_SYMBOL,
    decimals: int = USDT_DECIMALS,
) -> DataFrame:
    """One row per landed Transfer log of the token, decoded, with ``defect`` NULL when valid.

    Logs failing the Transfer filter are dropped here, never rejected. Copies of a log are combined
    map-side before the shuffle, so a log landed many times costs one row per map task.
    """
    kept = logs.where(is_token_transfer(logs, contract, topic))
    sender = F.get(F.col("topics"), 1)
    recipient = F.get(F.col("topics"), 2)
    raw = hex_to_uint(F.col("data"))
    defect = (
        F.when(sender.isNull(), F.lit("sender topic is missing"))
        .when(recipient.isNull(), F.lit("recipient topic is missing"))
        .otherwise(hex_quantity_defect(F.col("data"), "data"))
    )
    number = hex_to_long(F.col("blockNumber"))
    return _one_copy_per_log(kept.select(
        number.alias("block_number"),
        hex_to_long(F.col("logIndex")).cast("int").alias("log_index"),
        F.lower(F.col("transactionHash")).alias("tx_hash"),
        F.lit(symbol).alias("token_symbol"),
        topic_address(sender).alias("from_address"),
        topic_address(recipient).alias("to_address"),
        scale_down(raw, decimals).alias("amount"),
        block_bucket(number).alias("block_bucket"),
        defect.alias("defect"),
    ))


def _one_copy_per_log(parsed: DataFrame) -> DataFrame:
    """One row per (block_number, log_index): a valid copy before a malformed one, else the smallest.

    Logs whose block number or index does not decode are told apart by their transaction.
    """
    copy = F.struct(F.col("defect").isNotNull().alias("malformed"), *parsed.columns)
    unnumbered = F.when(F.col("block_number").isNull() | F.col("log_index").isNull(), F.col("tx_hash"))
    return (parsed.groupBy("block_number", "log_index", unnumbered.alias("unnumbered"))
            .agg(F.min(copy).alias("copy")).select("copy.*").drop("malformed"))


def _keep_chosen_copy(parsed: DataFrame, chosen: DataFrame | None) -> DataFrame:
    """The parsed rows (already of the kept copy), restricted to the (block, hash) pairs in ``chosen``."""
    if chosen is None:
        return parsed
    return parsed.join(chosen, ["block_number", "block_hash"], "left_semi")


def transactions_from_parsed(parsed: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Valid parsed transactions of the chosen copy of each block, one row per (block_number, tx_index).

    Copies of one block are equal once lower-cased, so a whole-row ``distinct`` removes
    them with a hash aggregate (partial on the map side), cheaper than a keyed first-row
    pick; it clusters on columns that include the join key, so no extra shuffle is added.
    """
    kept = _keep_chosen_copy(parsed.where(F.col("defect").isNull()), chosen)
    return kept.select(*TRANSACTION_COLUMNS).distinct()


def transfers_from_parsed(parsed: DataFrame) -> DataFrame:
    """Valid parsed transfers, one row per (block_number, log_index)."""
    return parsed.where(F.col("defect").isNull()).select(*TRANSFER_COLUMNS)


def transaction_rejects_from_parsed(parsed: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Malformed transactions of the chosen copy of each block, one row per record."""
    kept = _keep_chosen_copy(parsed.where(F.col("defect").isNotNull()), chosen)
    return (kept.select(F.lit("transaction").alias("source"), "block_number",
                        F.col("tx_index").alias("record_index"), "tx_hash",
                        F.col("defect").alias("reason"), "block_bucket")
            .distinct())


def transfer_rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("defect").isNotNull())
            .select(F.lit("log").alias("source"), "block_number",
                    F.col("log_index").alias("record_index"), "tx_hash",
                    F.col("defect").alias("reason"), "block_bucket")
            .distinct())


def unreadable_rejects(landed: DataFrame, source: str) -> DataFrame:
    """Landed blocks or logs that cannot be told apart or read at all: lines that are no JSON, and blocks
    without a usable number or hash."""
    reason = F.lit(None).cast("string")
    if source == "block":
        number = F.when(hex_to_long(F.col("number")).isNull(), F.concat(
            F.lit("block number cannot be decoded: "), F.left(F.coalesce("number", F.lit("missing")), F.lit(80))))
        reason = F.coalesce(number, F.when(F.col("hash").isNull(), F.lit("block hash is missing")))
    if UNREADABLE in landed.columns:
        reason = F.coalesce(F.concat(F.lit("line is no JSON: "), F.left(UNREADABLE, F.lit(80))), reason)
    number = hex_to_long(F.col("number" if source == "block" else "blockNumber"))
    return (landed.select(F.lit(source).alias("source"), number.alias("block_number"), F.lit(None).cast("int").alias("record_index"),
                          F.lower("hash" if source == "block" else "transactionHash").alias("tx_hash"), reason.alias("reason"),
                          block_bucket(number).alias("block_bucket"))
            .where("reason IS NOT NULL").distinct())


def decode_transactions(blocks: DataFrame) -> DataFrame:
    """The transactions table: one row per transaction of each distinct landed block."""
    return transactions_from_parsed(parse_transactions(blocks))


def decode_prices(blocks: DataFrame) -> DataFrame:
    """(block_number, tx_index, value_eth, gas_price_gwei) of the transactions table, without shuffling its texts."""
    return transactions_from_parsed(parse_transactions(blocks, texts=())).select(
        "block_number", "tx_index", "value_eth", "gas_price_gwei")


def decode_transfers(logs: DataFrame, **token) -> DataFrame:
    """The token_transfers table: one row per distinct Transfer log of the token."""
    return transfers_from_parsed(parse_transfers(logs, **token))


def decode_rejects(blocks: DataFrame, logs: DataFrame, **token) -> DataFrame:
    """Every distinct malformed transaction or Transfer log, with a reason."""
    return transaction_rejects_from_parsed(parse_transactions(blocks)).unionByName(
        transfer_rejects_from_parsed(parse_transfers(logs, **token)))


def decode_block_headers(blocks: DataFrame) -> DataFrame:
    """One row per distinct landed block number: hash, parent hash and block time (UTC).

    Only the header columns are read; the transaction lists are pruned from the scan.
    Copies that disagree keep the smallest lower-cased hash.
    """
    return (blocks.select(
                hex_to_long(F.col("number")).alias("block_number"),
                F.lower(F.col("hash")).alias("block_hash"),
                F.lower(F.col("parentHash")).alias("parent_hash"),
                F.timestamp_seconds(hex_to_long(F.col("timestamp"))).alias("block_time"))
            .groupBy("block_number")
            .agg(F.min("block_hash").alias("block_hash"),
                 F.min("parent_hash").alias("parent_hash"),
                 F.min("block_time").alias("block_time")))
