, bc AS (SELECT TRY_CAST(lower(number) AS BIGINT) AS block_number, count(*) AS block_copies
         FROM chain_blocks GROUP BY 1),
lc AS (SELECT block_number, max(n) AS max_log_copies FROM (
           SELECT TRY_CAST(lower(blockNumber) AS BIGINT) AS block_number, TRY_CAST(lower(logIndex) AS BIGINT) AS li,
                  count(*) AS n
           FROM chain_logs GROUP BY 1, 2) GROUP BY 1)
SELECT coalesce(bc.block_number, lc.block_number) AS block_number,
       coalesce(bc.block_copies, 0) AS block_copies, coalesce(lc.max_log_copies, 0) AS max_log_copies
FROM bc FULL OUTER JOIN lc ON bc.block_number = lc.block_number
WHERE coalesce(bc.block_copies, 0) > 1 OR coalesce(lc.max_log_copies, 0) > 1
