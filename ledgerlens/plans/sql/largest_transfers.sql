SELECT block_number, tx_hash, from_address, to_address, CAST(round(amount, 2) AS DECIMAL(38,2)) AS usdt_amount
FROM token_transfers ORDER BY amount DESC, block_number ASC, log_index ASC LIMIT 5
