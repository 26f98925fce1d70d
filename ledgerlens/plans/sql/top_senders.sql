, top AS (
    SELECT from_address AS wallet_address, count(*) AS total_transfers, sum(amount) AS total_usdt_sent
    FROM token_transfers GROUP BY from_address
    ORDER BY total_usdt_sent DESC, wallet_address ASC LIMIT 10
)
SELECT t.wallet_address, t.total_transfers, t.total_usdt_sent,
       CAST(t.total_usdt_sent AS DOUBLE) / t.total_transfers AS avg_transfer_size,
       coalesce(r.label, t.wallet_address) AS entity_label
FROM top t LEFT JOIN registry_label r ON r.address = t.wallet_address
ORDER BY t.total_usdt_sent DESC, t.wallet_address
