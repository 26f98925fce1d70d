, per AS (
    SELECT from_address AS deployer, count(*) AS deployments, sum(value_eth) AS value_eth,
           min(block_number) AS first_block, max(block_number) AS last_block
    FROM transactions WHERE to_address IS NULL OR to_address = ''
    GROUP BY from_address
)
SELECT p.deployer, p.deployments, p.value_eth, p.first_block, p.last_block,
       CASE WHEN p.deployer IS NULL OR p.deployer = '' THEN 'No Outbound Transfer Logged'
            ELSE coalesce(r.label, p.deployer) END AS deployer_label
FROM per p LEFT JOIN registry_label r ON r.address = p.deployer
