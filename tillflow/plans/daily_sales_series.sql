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
s AS (
  SELECT store_id, product_id, CAST(ts AS DATE) AS day, sum(CAST(quantity AS DOUBLE)) AS u
  FROM lines WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2, 3
),
spans AS (SELECT store_id, product_id, min(day) AS d0, max(day) AS d1 FROM s GROUP BY 1, 2),
grid AS (
  SELECT store_id, product_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT g.store_id, g.product_id, g.day, coalesce(s.u, 0.0) AS units
FROM grid g LEFT JOIN s ON g.store_id = s.store_id AND g.product_id = s.product_id AND g.day = s.day
