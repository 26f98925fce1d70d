SELECT t.block_number, t.tx_hash, t.to_address, t.value_eth, t.gas_price_gwei,
       CASE WHEN t.to_address IS NULL OR t.to_address = '' THEN 'No Outbound Transfer Logged'
            ELSE coalesce(r.label, t.to_address) END AS to_label
FROM transactions t LEFT JOIN registry_label r ON r.address = t.to_address
WHERE t.from_address = '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c'
ORDER BY t.block_number DESC, t.tx_index ASC
