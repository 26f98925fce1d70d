SELECT t.tx_count, s.transfer_count, s.total_volume,
       format('{:,}', t.tx_count) AS tx_count_text,
       format('{:,}', s.transfer_count) AS transfer_count_text,
       CASE WHEN s.total_volume IS NOT NULL THEN '$' || format('{:,.2f}', CAST(s.total_volume AS DOUBLE)) END
           AS total_volume_text
FROM (SELECT count(*) AS tx_count FROM transactions) t,
     (SELECT count(*) AS transfer_count, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_volume
      FROM token_transfers) s
