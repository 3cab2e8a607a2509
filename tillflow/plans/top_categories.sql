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
per AS (
  SELECT p.category, coalesce(sum(l.total_amount), 0) AS rev
  FROM lines l JOIN products p ON l.product_id = p.product_id
  WHERE p.category IS NOT NULL GROUP BY p.category
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY rev DESC, category) AS INTEGER) AS rank, category, CAST(rev AS DOUBLE) AS revenue
  FROM per ORDER BY rev DESC, category LIMIT 10
)
SELECT rank, category, revenue,
       (SELECT revenue FROM top WHERE rank = 1) / (SELECT sum(revenue) FROM top) * 100.0 AS leader_share_pct
FROM top
