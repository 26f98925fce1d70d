, addr AS (
    SELECT from_address AS address, true AS s, false AS p FROM transactions
    UNION ALL SELECT to_address, false, false FROM transactions
    UNION ALL SELECT from_address, false, true FROM token_transfers
    UNION ALL SELECT to_address, false, true FROM token_transfers
)
SELECT count(DISTINCT address) AS active_wallets,
       count(DISTINCT address) FILTER (WHERE s) AS tx_senders,
       count(DISTINCT address) FILTER (WHERE p) AS transfer_parties
FROM addr WHERE address IS NOT NULL
