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
ltv AS (
  SELECT customer_id, CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS ltv
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
),
edges AS (
  SELECT quantile_cont(ltv, 0.25) AS p25, quantile_cont(ltv, 0.5) AS p50, quantile_cont(ltv, 0.75) AS p75 FROM ltv
)
SELECT customer_id, ltv,
       CASE WHEN ltv <= p25 THEN 'Low' WHEN ltv <= p50 THEN 'Medium' WHEN ltv <= p75 THEN 'High' ELSE 'Premium' END AS segment,
       p25, p50, p75
FROM ltv CROSS JOIN edges
