, ex AS (SELECT DISTINCT lower(trim(address)) AS address FROM entity_registry WHERE category = 'exchange'),
flagged AS (
    SELECT CAST(h.block_time AS DATE) AS day, t.amount, t.from_address, t.to_address,
           t.to_address IN (SELECT address FROM ex) AND t.from_address NOT IN (SELECT address FROM ex) AS inbound,
           t.from_address IN (SELECT address FROM ex) AND t.to_address NOT IN (SELECT address FROM ex) AS outbound
    FROM token_transfers t JOIN headers h USING (block_number)
),
sided AS (
    SELECT day, amount, inbound, outbound,
           CASE WHEN inbound THEN to_address ELSE from_address END AS exchange_address
    FROM flagged WHERE inbound OR outbound
),
labelled AS (
    SELECT s.*, CASE WHEN s.exchange_address IS NULL OR s.exchange_address = '' THEN 'No Outbound Transfer Logged'
                     ELSE coalesce(r.label, s.exchange_address) END AS entity
    FROM sided s LEFT JOIN registry_label r ON r.address = s.exchange_address
)
SELECT day, entity,
       CAST(coalesce(sum(amount) FILTER (WHERE inbound), 0) AS DECIMAL(38,6)) AS inflow,
       CAST(coalesce(sum(amount) FILTER (WHERE outbound), 0) AS DECIMAL(38,6)) AS outflow,
       CAST(coalesce(sum(amount) FILTER (WHERE inbound), 0) - coalesce(sum(amount) FILTER (WHERE outbound), 0)
            AS DECIMAL(38,6)) AS netflow,
       count(*) FILTER (WHERE inbound) AS inflow_count, count(*) FILTER (WHERE outbound) AS outflow_count
FROM labelled GROUP BY day, entity
