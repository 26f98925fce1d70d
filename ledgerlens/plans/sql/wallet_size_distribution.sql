, sides AS (
    SELECT 'sent' AS direction, amount FROM token_transfers
    WHERE from_address = '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c'
    UNION ALL
    SELECT 'received', amount FROM token_transfers
    WHERE to_address = '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c'
)
SELECT direction,
       CAST(CASE WHEN amount < 1 THEN 0 WHEN amount >= 1000000000 THEN 10
                 ELSE length(CAST(CAST(floor(amount) AS HUGEINT) AS VARCHAR)) END AS INTEGER) AS bucket,
       count(*) AS transfer_count, sum(amount) AS volume
FROM sides GROUP BY ALL
