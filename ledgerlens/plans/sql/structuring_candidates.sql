SELECT t.from_address, date_trunc('hour', h.block_time) AS window_start,
       date_trunc('hour', h.block_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS transfer_count, sum(t.amount) AS total_amount
FROM token_transfers t JOIN headers h USING (block_number)
WHERE t.amount >= 10000 AND t.amount < 50000
GROUP BY 1, 2, 3
HAVING count(*) >= 3 AND sum(t.amount) >= 50000
