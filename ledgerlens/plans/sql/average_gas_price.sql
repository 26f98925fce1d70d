SELECT count(*) AS tx_count, CAST(sum(gas_price_gwei) AS DOUBLE) / count(*) AS avg_gas_gwei,
       min(gas_price_gwei) AS min_gas_gwei, max(gas_price_gwei) AS max_gas_gwei
FROM transactions
