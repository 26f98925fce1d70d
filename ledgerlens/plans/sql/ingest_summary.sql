SELECT h.block_number,
       coalesce((SELECT count(*) FROM transactions t WHERE t.block_number = h.block_number), 0) AS tx_saved,
       coalesce((SELECT count(*) FROM token_transfers t WHERE t.block_number = h.block_number), 0) AS transfers_saved
FROM headers h
