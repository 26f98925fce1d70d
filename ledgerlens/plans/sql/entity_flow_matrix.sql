SELECT coalesce(rf.category, 'unlabelled') AS from_category, coalesce(rt.category, 'unlabelled') AS to_category,
       count(*) AS transfer_count, sum(t.amount) AS volume, count(*) FILTER (WHERE t.amount >= 50000) AS whale_count
FROM token_transfers t
LEFT JOIN registry rf ON rf.address = t.from_address
LEFT JOIN registry rt ON rt.address = t.to_address
GROUP BY 1, 2
