SELECT coalesce((SELECT label FROM registry_label WHERE address = '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c'),
                '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c') AS entity_label,
       (SELECT count(*) FROM transactions WHERE from_address = '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c')
           AS eth_tx_count,
       (SELECT count(*) FROM token_transfers WHERE from_address = '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c'
                                               OR to_address = '0x5e1f0c3a9b7d24e86a0f13c9d27b4e8a61f0d39c')
           AS transfer_count
