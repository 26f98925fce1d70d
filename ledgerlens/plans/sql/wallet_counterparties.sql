, sides AS (
    SELECT to_address AS counterparty, true AS sent, amount FROM token_transfers
    WHERE from_address = '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c'
    UNION ALL
    SELECT from_address, false, amount FROM token_transfers
    WHERE to_address = '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c'
), per AS (
    SELECT counterparty,
           count(*) FILTER (WHERE sent) AS sent_count,
           CAST(coalesce(sum(amount) FILTER (WHERE sent), 0) AS DECIMAL(38,6)) AS sent_amount,
           count(*) FILTER (WHERE NOT sent) AS received_count,
           CAST(coalesce(sum(amount) FILTER (WHERE NOT sent), 0) AS DECIMAL(38,6)) AS received_amount
    FROM sides GROUP BY counterparty
)
SELECT p.*, coalesce(r.label, p.counterparty) AS label
FROM per p LEFT JOIN registry_label r ON r.address = p.counterparty
