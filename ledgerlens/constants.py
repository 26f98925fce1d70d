"""Fixed values of the domain: token, event signature, thresholds and display texts."""

from decimal import Decimal

# Tether USD token contract on Ethereum mainnet (lower-case form) and its decimals.
USDT_CONTRACT = "0xdac17f958d2ee523a2206206994597c13d831ec7"
USDT_SYMBOL = "USDT"
USDT_DECIMALS = 6

# keccak256("Transfer(address,address,uint256)"): first topic of an ERC-20 Transfer event.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

# A transfer of at least this many token units is a whale transfer (inclusive).
WHALE_THRESHOLD = Decimal("50000")

# Label shown for a missing address (NULL or empty), e.g. a contract creation's recipient.
MISSING_ADDRESS_LABEL = "No Outbound Transfer Logged"

# Shown in money-trail tables for a missing or non-positive amount.
EM_DASH = "—"

# Transaction page of the public block explorer; the hash is appended.
EXPLORER_TX_URL = "https://etherscan.io/tx/"

# Blocks per storage partition of the decoded tables (block_bucket = block_number div this).
BLOCKS_PER_BUCKET = 100000

# Ethereum mainnet block interval, used as the live micro-batch trigger.
BLOCK_INTERVAL = "12 seconds"

# Exchange hot wallet that sends many token transfers; the default wallet to inspect
# and the default source of the fund tracers.
EXCHANGE_HOT_WALLET = "0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c"
