SELECT to_address AS address,
       arg_min(from_address, (block_number, log_index)) AS funder,
       min(block_number) AS first_block,
       arg_min(amount, (block_number, log_index)) AS first_amount
FROM token_transfers WHERE from_address <> to_address GROUP BY to_address
