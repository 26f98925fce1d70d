, ex AS (SELECT DISTINCT lower(trim(address)) AS address FROM entity_registry WHERE category = 'exchange'),
flagged AS (
    SELECT date_trunc('hour', h.block_time) AS hour_start, t.amount,
           t.to_address IN (SELECT address FROM ex) AND t.from_address NOT IN (SELECT address FROM ex) AS inbound,
           t.from_address IN (SELECT address FROM ex) AND t.to_address NOT IN (SELECT address FROM ex) AS outbound
    FROM token_transfers t JOIN headers h USING (block_number)
)
SELECT hour_start,
       CAST(coalesce(sum(amount) FILTER (WHERE inbound), 0) AS DECIMAL(38,6)) AS inflow,
       CAST(coalesce(sum(amount) FILTER (WHERE outbound), 0) AS DECIMAL(38,6)) AS outflow,
       CAST(coalesce(sum(amount) FILTER (WHERE inbound), 0) - coalesce(sum(amount) FILTER (WHERE outbound), 0)
            AS DECIMAL(38,6)) AS netflow,
       count(*) FILTER (WHERE inbound) AS inflow_count, count(*) FILTER (WHERE outbound) AS outflow_count
FROM flagged WHERE inbound OR outbound GROUP BY hour_start
