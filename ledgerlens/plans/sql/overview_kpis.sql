SELECT t.tx_count, s.transfer_count, s.volume, s.whale_count,
       format('{:,}', t.tx_count) AS tx_count_text,
       format('{:,}', s.transfer_count) AS transfer_count_text,
       '$' || format('{:,.2f}', CAST(s.volume AS DOUBLE)) AS volume_text,
       format('{:,}', s.whale_count) AS whale_count_text
FROM (SELECT count(*) AS tx_count FROM transactions) t,
     (SELECT count(*) AS transfer_count,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS volume,
             count(*) FILTER (WHERE amount >= 50000) AS whale_count
      FROM token_transfers) s
