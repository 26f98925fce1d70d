"""Fixed schemas of landed inputs and stored tables. Nothing is inferred on read."""

from pyspark.sql import types as T

RAW_TRANSACTION = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("gasPrice", T.StringType()),
    T.StructField("nonce", T.StringType()),
    T.StructField("transactionIndex", T.StringType()),
    T.StructField("input", T.StringType()),
])

# One landed eth_getBlockByNumber(n, true) response.
RAW_BLOCK = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("parentHash", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("transactions", T.ArrayType(RAW_TRANSACTION)),
])

# One landed eth_getLogs entry.
RAW_LOG = T.StructType([
    T.StructField("blockNumber", T.StringType()),
    T.StructField("blockHash", T.StringType()),
    T.StructField("transactionHash", T.StringType()),
    T.StructField("transactionIndex", T.StringType()),
    T.StructField("logIndex", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("data", T.StringType()),
])

REGISTRY = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("category", T.StringType()),
])

ENTITY_ADDRESSES = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("category", T.StringType()),
])

# One landed transaction receipt, one block header, one response text of a node.
RAW_RECEIPT = T.StructType([T.StructField(name, T.StringType()) for name in (
    "transactionHash", "blockNumber", "transactionIndex", "status", "gasUsed", "effectiveGasPrice")])
RAW_HEADER = T.StructType([T.StructField(name, T.StringType()) for name in (
    "number", "baseFeePerGas", "gasUsed", "gasLimit")])
RPC_RESPONSE = T.StructType([T.StructField(name, T.StringType()) for name in (
    "requestId", "method", "blockNumber", "body")])

TRANSACTIONS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("tx_index", T.IntegerType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value_eth", T.DecimalType(38, 18)),
    T.StructField("gas_price_gwei", T.DecimalType(38, 9)),
    T.StructField("block_bucket", T.LongType()),
])

TOKEN_TRANSFERS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("token_symbol", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 6)),
    T.StructField("block_bucket", T.LongType()),
])

REJECTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("record_index", T.IntegerType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("block_bucket", T.LongType()),
])

ALERTS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 6)),
    T.StructField("tx_url", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("block_bucket", T.LongType()),
])

# Alerts that a notifier has accepted.
DELIVERIES = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("block_bucket", T.LongType()),
])

# Decoded block header: one row per distinct landed block number.
BLOCK_HEADERS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("parent_hash", T.StringType()),
    T.StructField("block_time", T.TimestampType()),
])

# Stored landed-block headers: one row per ingested block (also the commit marker of a
# streamed block: it is written after the block's transactions and rejects).
BLOCKS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("parent_hash", T.StringType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("tx_count", T.IntegerType()),
    T.StructField("block_bucket", T.LongType()),
])

WHALE_FEED = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("usdt_amount", T.DecimalType(38, 6)),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("from_entity", T.StringType()),
    T.StructField("to_entity", T.StringType()),
    T.StructField("block_bucket", T.LongType()),
])

# Live aggregates maintained by the streaming jobs.
BLOCK_ACTIVITY_LIVE = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("tx_count", T.LongType()),
    T.StructField("gas_sum", T.DecimalType(38, 9)),
    T.StructField("avg_gas", T.DoubleType()),
    T.StructField("block_bucket", T.LongType()),
])

SENDER_TOTALS_LIVE = T.StructType([
    T.StructField("wallet_address", T.StringType()),
    T.StructField("total_transfers", T.LongType()),
    T.StructField("total_usdt_sent", T.DecimalType(38, 6)),
    T.StructField("key_bucket", T.IntegerType()),
])

OVERVIEW_LIVE = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("tx_count", T.LongType()),
    T.StructField("transfer_count", T.LongType()),
    T.StructField("volume", T.DecimalType(38, 6)),
    T.StructField("whale_count", T.LongType()),
])

BLOCK_TRANSFER_TOTALS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("transfer_count", T.LongType()),
    T.StructField("volume", T.DecimalType(38, 6)),
    T.StructField("whale_count", T.LongType()),
    T.StructField("month", T.DateType()),
])

HOURLY_VOLUME_LIVE = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("transfer_count", T.LongType()),
    T.StructField("volume", T.DecimalType(38, 6)),
    T.StructField("whale_count", T.LongType()),
    T.StructField("month", T.DateType()),
])

SENDER_BLOCK_BAND = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("transfer_count", T.LongType()),
    T.StructField("total_amount", T.DecimalType(38, 6)),
    T.StructField("month", T.DateType()),
])

STRUCTURING_ALERTS = T.StructType([
    T.StructField("from_address", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("transfer_count", T.LongType()),
    T.StructField("total_amount", T.DecimalType(38, 6)),
    T.StructField("month", T.DateType()),
])
