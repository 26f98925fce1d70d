SELECT source, block_number, record_index, tx_hash FROM rejects
