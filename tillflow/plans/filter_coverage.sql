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
k AS (SELECT count(*) AS kept_rows FROM lines WHERE CAST(ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
t AS (SELECT count(*) AS total_rows FROM pos_transactions)
SELECT kept_rows, total_rows,
       CASE WHEN total_rows > 0 THEN kept_rows / total_rows * 100.0 ELSE 0.0 END AS kept_pct
FROM k CROSS JOIN t
