-- Decoded tables in DuckDB SQL over the landed views chain_blocks, chain_logs and
-- entity_registry: the reference definition the Spark decoders are tested against.
-- Query files continue this WITH list and end in a SELECT.
WITH
blk AS (
    SELECT TRY_CAST(lower(number) AS BIGINT) AS block_number,
           lower(hash) AS block_hash,
           lower(parentHash) AS parent_hash,
           TRY_CAST(lower("timestamp") AS BIGINT) AS ts,
           transactions
    FROM chain_blocks
),
chosen AS (
    SELECT block_number, min(block_hash) AS block_hash FROM blk GROUP BY block_number
),
tx_raw AS (
    SELECT b.block_number, b.block_hash,
           CAST(generate_subscripts(b.transactions, 1) - 1 AS INTEGER) AS tx_index,
           unnest(b.transactions) AS tx
    FROM blk b
),
tx_num AS (
    SELECT block_number, block_hash, tx_index,
           lower(tx.hash) AS tx_hash, lower(tx."from") AS from_address, lower(tx."to") AS to_address,
           CASE WHEN regexp_full_match(tx."value", '0[xX][0-9a-fA-F]+')
                THEN TRY_CAST('0x' || substr(tx."value", 3) AS UHUGEINT) END AS value_wei,
           CASE WHEN regexp_full_match(tx.gasPrice, '0[xX][0-9a-fA-F]+')
                THEN TRY_CAST('0x' || substr(tx.gasPrice, 3) AS UHUGEINT) END AS gas_wei
    FROM tx_raw
),
tx_checked AS (
    SELECT *,
           tx_hash IS NOT NULL AND from_address IS NOT NULL
           AND value_wei IS NOT NULL AND value_wei <= CAST('99999999999999999999999999999999999999' AS UHUGEINT)
           AND gas_wei IS NOT NULL AND gas_wei <= CAST('99999999999999999999999999999999999999' AS UHUGEINT)
           AS ok
    FROM tx_num
    WHERE (block_number, block_hash) IN (SELECT block_number, block_hash FROM chosen)
),
transactions AS (
    SELECT DISTINCT block_number, tx_index, tx_hash, from_address, to_address,
           CAST(CAST(value_wei // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST(value_wei % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS value_eth,
           CAST(CAST(gas_wei // 1000000000 AS VARCHAR) || '.' || lpad(CAST(gas_wei % 1000000000 AS VARCHAR), 9, '0') AS DECIMAL(38,9)) AS gas_price_gwei,
           block_number // 100000 AS block_bucket
    FROM tx_checked WHERE ok
),
lg AS (
    SELECT TRY_CAST(lower(blockNumber) AS BIGINT) AS block_number,
           CAST(TRY_CAST(lower(logIndex) AS BIGINT) AS INTEGER) AS log_index,
           lower(transactionHash) AS tx_hash,
           topics[2] AS t1, topics[3] AS t2,
           CASE WHEN regexp_full_match(data, '0[xX][0-9a-fA-F]+')
                THEN TRY_CAST('0x' || substr(data, 3) AS UHUGEINT) END AS raw_amount
    FROM chain_logs
    WHERE lower(address) = '0xdac17f958d2ee523a2206206994597c13d831ec7'
      AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
      AND len(topics) = 3
),
lg_checked AS (
    SELECT *,
           t1 IS NOT NULL AND t2 IS NOT NULL AND raw_amount IS NOT NULL
           AND raw_amount <= CAST('99999999999999999999999999999999999999' AS UHUGEINT) AS ok
    FROM lg
),
token_transfers AS (
    SELECT DISTINCT block_number, log_index, tx_hash, 'USDT' AS token_symbol,
           '0x' || lower(right(t1, 40)) AS from_address,
           '0x' || lower(right(t2, 40)) AS to_address,
           CAST(CAST(raw_amount // 1000000 AS VARCHAR) || '.' || lpad(CAST(raw_amount % 1000000 AS VARCHAR), 6, '0') AS DECIMAL(38,6)) AS amount,
           block_number // 100000 AS block_bucket
    FROM lg_checked WHERE ok
),
rejects AS (
    SELECT DISTINCT 'transaction' AS source, block_number, tx_index AS record_index, tx_hash
    FROM tx_checked WHERE NOT ok
    UNION ALL
    SELECT DISTINCT 'log' AS source, block_number, log_index AS record_index, tx_hash
    FROM lg_checked WHERE NOT ok
),
headers AS (
    SELECT block_number, min(block_hash) AS block_hash, min(parent_hash) AS parent_hash,
           min(make_timestamp(ts * 1000000)) AS block_time
    FROM blk GROUP BY block_number
),
registry AS (
    SELECT lower(trim(address)) AS address, min(label) AS label, min(category) AS category
    FROM entity_registry GROUP BY 1
),
registry_label AS (
    SELECT address, label FROM registry
)
