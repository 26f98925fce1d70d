, nums AS (SELECT DISTINCT block_number FROM blk),
nxt AS (SELECT block_number, lead(block_number) OVER (ORDER BY block_number) AS next_block FROM nums)
SELECT block_number + 1 AS gap_start, next_block - 1 AS gap_end, next_block - block_number - 1 AS missing_blocks
FROM nxt WHERE next_block - block_number > 1
