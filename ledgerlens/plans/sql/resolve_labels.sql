, addr AS (
    SELECT from_address AS address FROM transactions
    UNION SELECT to_address FROM transactions
    UNION SELECT from_address FROM token_transfers
    UNION SELECT to_address FROM token_transfers
)
SELECT a.address,
       CASE WHEN a.address IS NULL OR a.address = '' THEN 'No Outbound Transfer Logged'
            ELSE coalesce(r.label, a.address) END AS label
FROM addr a LEFT JOIN registry_label r ON r.address = a.address
