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
SELECT l.transaction_id, l.product_id, p.category, l.quantity,
       CAST(l.total_amount AS DOUBLE) AS total_amount, CAST(p.base_cost AS DOUBLE) AS base_cost,
       CAST(l.quantity * p.base_cost AS DOUBLE) AS cost,
       CAST(l.total_amount - l.quantity * p.base_cost AS DOUBLE) AS profit
FROM lines l LEFT JOIN (SELECT * FROM products WHERE product_id IS NOT NULL) p ON l.product_id = p.product_id
