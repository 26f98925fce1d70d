, top AS (
    SELECT to_address AS wallet_address, count(*) AS total_transfers, sum(amount) AS total_usdt_received
    FROM token_transfers GROUP BY to_address
    ORDER BY total_usdt_received DESC, wallet_address ASC LIMIT 10
)
SELECT t.wallet_address, t.total_transfers, t.total_usdt_received,
       CAST(t.total_usdt_received AS DOUBLE) / t.total_transfers AS avg_transfer_size,
       coalesce(r.label, t.wallet_address) AS entity_label
FROM top t LEFT JOIN registry_label r ON r.address = t.wallet_address
ORDER BY t.total_usdt_received DESC, t.wallet_address
