SELECT block_number, count(*) AS transfer_count, sum(amount) AS volume, max(amount) AS max_amount,
       count(DISTINCT from_address) AS distinct_senders
FROM token_transfers GROUP BY block_number
