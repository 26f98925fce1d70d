SELECT block_number, tx_index, tx_hash, from_address, to_address, value_eth, gas_price_gwei, block_bucket
FROM transactions
