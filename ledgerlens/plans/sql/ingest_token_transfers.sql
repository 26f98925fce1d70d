SELECT block_number, log_index, tx_hash, token_symbol, from_address, to_address, amount, block_bucket
FROM token_transfers
