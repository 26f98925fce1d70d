, top AS (
    SELECT from_address AS wallet_address, count(*) AS total_txs,
           CAST(sum(gas_price_gwei) AS DOUBLE) / count(*) AS avg_gas_gwei, max(gas_price_gwei) AS max_gas_gwei
    FROM transactions GROUP BY from_address
    ORDER BY avg_gas_gwei DESC, wallet_address ASC LIMIT 10
)
SELECT coalesce(r.label, t.wallet_address) AS entity_label, t.total_txs,
       format('{:,.2f}', t.avg_gas_gwei) || ' Gwei' AS avg_gas_gwei,
       format('{:,.2f}', CAST(t.max_gas_gwei AS DOUBLE)) || ' Gwei' AS max_gas_gwei
FROM top t LEFT JOIN registry_label r ON r.address = t.wallet_address
ORDER BY t.avg_gas_gwei DESC, t.wallet_address
