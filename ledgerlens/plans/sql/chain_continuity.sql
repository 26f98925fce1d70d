, pb AS (SELECT block_number, min(block_hash) AS block_hash, count(DISTINCT block_hash) AS hashes,
                min(parent_hash) AS parent_hash
         FROM blk GROUP BY block_number)
SELECT n.block_number, n.parent_hash, p.block_hash AS previous_hash
FROM pb n LEFT JOIN pb p ON p.block_number = n.block_number - 1
WHERE (p.block_hash IS NOT NULL AND n.parent_hash <> p.block_hash) OR n.hashes > 1
