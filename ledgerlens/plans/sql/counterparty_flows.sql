SELECT from_address, to_address, count(*) AS transfer_count, sum(amount) AS total_amount,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM token_transfers GROUP BY from_address, to_address
