SELECT t.block_number, t.amount AS usdt_amount, t.from_address, t.to_address, t.tx_hash,
       coalesce(rf.label, t.from_address) AS from_entity, coalesce(rt.label, t.to_address) AS to_entity
FROM token_transfers t
LEFT JOIN registry_label rf ON rf.address = t.from_address
LEFT JOIN registry_label rt ON rt.address = t.to_address
WHERE t.amount >= 50000
ORDER BY t.block_number DESC, t.amount DESC, t.log_index ASC
