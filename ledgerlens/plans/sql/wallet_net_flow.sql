, sides AS (
    SELECT to_address AS address, true AS inbound, amount FROM token_transfers
    UNION ALL
    SELECT from_address, false, amount FROM token_transfers
)
SELECT address,
       count(*) FILTER (WHERE inbound) AS transfers_in,
       CAST(coalesce(sum(amount) FILTER (WHERE inbound), 0) AS DECIMAL(38,6)) AS inflow,
       count(*) FILTER (WHERE NOT inbound) AS transfers_out,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT inbound), 0) AS DECIMAL(38,6)) AS outflow,
       CAST(coalesce(sum(amount) FILTER (WHERE inbound), 0) - coalesce(sum(amount) FILTER (WHERE NOT inbound), 0)
            AS DECIMAL(38,6)) AS net_flow
FROM sides GROUP BY address
