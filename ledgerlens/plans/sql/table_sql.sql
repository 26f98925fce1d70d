SELECT COALESCE(t.block_number, x.block_number) AS block_number,
       COALESCE(t.tx_count, 0) AS tx_count,
       COALESCE(x.transfer_count, 0) AS transfer_count,
       COALESCE(x.volume, CAST(0 AS DECIMAL(38, 6))) AS volume
FROM (SELECT block_number, COUNT(*) AS tx_count FROM transactions GROUP BY block_number) t
FULL OUTER JOIN (
    SELECT block_number, COUNT(*) AS transfer_count, SUM(amount) AS volume
    FROM token_transfers WHERE amount >= 0 GROUP BY block_number) x
ON t.block_number = x.block_number
