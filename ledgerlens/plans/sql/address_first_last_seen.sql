, sides AS (
    SELECT block_number, from_address AS address, true AS is_tx FROM transactions
    UNION ALL
    SELECT block_number, to_address, true FROM transactions
    WHERE to_address IS DISTINCT FROM from_address
    UNION ALL
    SELECT block_number, from_address, false FROM token_transfers
    UNION ALL
    SELECT block_number, to_address, false FROM token_transfers WHERE to_address <> from_address
)
SELECT address, min(block_number) AS first_block, max(block_number) AS last_block,
       count(*) FILTER (WHERE is_tx) AS tx_appearances, count(*) FILTER (WHERE NOT is_tx) AS transfer_appearances
FROM sides WHERE address IS NOT NULL GROUP BY address
