WITH lines AS (
  SELECT transaction_id, product_id, store_id, customer_id, employee_id,
         try_cast(replace(trim(ts), 'T', ' ') AS TIMESTAMP) AS ts,
         quantity,
         CAST(unit_price AS DECIMAL(18,4)) AS unit_price,
         discount,
         CAST(total_amount AS DECIMAL(18,4)) AS total_amount,
         payment_method,
         loaded_at
  FROM pos_transactions
  WHERE regexp_full_match(trim(ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND substr(trim(ts), 12, 2) <= '23'
    AND try_cast(replace(trim(ts), 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
amt AS (SELECT ts, total_amount FROM lines WHERE total_amount IS NOT NULL),
anchor AS (SELECT max(ts) AS max_ts, count(*) AS n FROM amt),
sums AS (
  SELECT coalesce(sum(CASE WHEN ts >= max_ts - INTERVAL 30 DAY THEN total_amount END), 0) AS cur,
         coalesce(sum(CASE WHEN ts >= max_ts - INTERVAL 60 DAY AND ts < max_ts - INTERVAL 30 DAY THEN total_amount END), 0) AS prev
  FROM amt CROSS JOIN anchor
)
SELECT max_ts, CAST(cur AS DOUBLE) AS current_revenue, CAST(prev AS DOUBLE) AS previous_revenue,
       CASE WHEN n < 2 OR prev <= 0 THEN 0.0 ELSE (CAST(cur AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) * 100.0 END AS growth_pct
FROM anchor CROSS JOIN sums
