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
)
SELECT customer_id,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_spent,
       count(total_amount) AS visits,
       CASE WHEN count(total_amount) > 0 THEN CAST(coalesce(sum(total_amount), 0) AS DOUBLE) / count(total_amount) END AS avg_spend,
       min(ts) AS first_visit, max(ts) AS last_visit,
       CAST(date_sub('day', min(ts), max(ts)) + 1 AS INTEGER) AS lifespan_days,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS ltv
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
