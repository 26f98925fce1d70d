, hourly AS (
    SELECT t.from_address, date_trunc('hour', h.block_time) AS hour_start,
           count(*) AS transfer_count,
           count(*) FILTER (WHERE t.amount >= 100 AND t.amount % 100 = 0) AS round_count,
           sum(t.amount) FILTER (WHERE t.amount >= 100 AND t.amount % 100 = 0) AS round_volume
    FROM token_transfers t JOIN headers h USING (block_number)
    GROUP BY 1, 2
)
SELECT from_address, hour_start, transfer_count, round_count, round_volume,
       CAST(round_count AS DOUBLE) / transfer_count AS round_share
FROM hourly WHERE round_count >= 2
