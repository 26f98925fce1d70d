, sent AS (SELECT from_address AS address, count(*) AS c, sum(amount) AS a FROM token_transfers GROUP BY 1),
recv AS (SELECT to_address AS address, count(*) AS c, sum(amount) AS a FROM token_transfers GROUP BY 1),
txs AS (SELECT from_address AS address, count(*) AS c FROM transactions GROUP BY 1)
SELECT e.address, e.label, e.category,
       coalesce(s.c, 0) AS sent_count, CAST(coalesce(s.a, 0) AS DECIMAL(38,6)) AS sent_amount,
       coalesce(r.c, 0) AS received_count, CAST(coalesce(r.a, 0) AS DECIMAL(38,6)) AS received_amount,
       coalesce(x.c, 0) AS tx_sent_count
FROM entity_registry e
LEFT JOIN sent s ON s.address = lower(trim(e.address))
LEFT JOIN recv r ON r.address = lower(trim(e.address))
LEFT JOIN txs x ON x.address = lower(trim(e.address))
