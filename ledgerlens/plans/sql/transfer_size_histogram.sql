, b AS (
    SELECT CAST(CASE WHEN amount < 1 THEN 0 WHEN amount >= 1000000000 THEN 10
                     ELSE length(CAST(CAST(floor(amount) AS HUGEINT) AS VARCHAR)) END AS INTEGER) AS bucket,
           amount
    FROM token_transfers
)
SELECT bucket,
       CAST(CASE WHEN bucket = 0 THEN 0 ELSE pow(10, bucket - 1) END AS DECIMAL(38,6)) AS lower_bound,
       CAST(CASE WHEN bucket < 10 THEN pow(10, bucket) END AS DECIMAL(38,6)) AS upper_bound,
       count(*) AS transfer_count, sum(amount) AS volume
FROM b GROUP BY bucket
