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
names AS (
  SELECT store_id, max(store_name) AS store_name FROM stores WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT DISTINCT l.store_id,
       coalesce(n.store_name, 'Unknown Store') AS store_name,
       coalesce(n.store_name, 'Store ' || CAST(l.store_id AS VARCHAR)) AS store_display
FROM lines l LEFT JOIN names n ON l.store_id = n.store_id
WHERE l.store_id IS NOT NULL
