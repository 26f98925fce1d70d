SELECT t.block_number, t.tx_hash, t.from_address, t.to_address,
       '$' || format('{:,.2f}', CAST(t.amount AS DOUBLE)) AS amount,
       coalesce(rf.label, t.from_address) AS from_label, coalesce(rt.label, t.to_address) AS to_label
FROM token_transfers t
LEFT JOIN registry_label rf ON rf.address = t.from_address
LEFT JOIN registry_label rt ON rt.address = t.to_address
WHERE t.from_address = '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c'
   OR t.to_address = '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c'
ORDER BY t.block_number DESC, t.log_index ASC
