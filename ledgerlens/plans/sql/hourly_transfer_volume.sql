SELECT date_trunc('hour', h.block_time) AS hour_start, count(*) AS transfer_count, sum(t.amount) AS volume,
       count(*) FILTER (WHERE t.amount >= 50000) AS whale_count
FROM token_transfers t JOIN headers h USING (block_number)
GROUP BY 1
