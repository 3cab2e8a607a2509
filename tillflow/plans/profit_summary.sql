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
lp AS (
  SELECT l.total_amount, l.quantity * p.base_cost AS cost, l.total_amount - l.quantity * p.base_cost AS profit
  FROM lines l LEFT JOIN (SELECT * FROM products WHERE product_id IS NOT NULL) p ON l.product_id = p.product_id
),
t AS (
  SELECT CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(cost), 0) AS DOUBLE) AS cost,
         CAST(coalesce(sum(profit), 0) AS DOUBLE) AS profit
  FROM lp
)
SELECT revenue, cost, profit,
       CASE WHEN revenue > 0 THEN profit / revenue * 100.0 ELSE 0.0 END AS margin_pct,
       CASE WHEN (CASE WHEN revenue > 0 THEN profit / revenue * 100.0 ELSE 0.0 END) >= 40 THEN 'exceptional'
            WHEN (CASE WHEN revenue > 0 THEN profit / revenue * 100.0 ELSE 0.0 END) >= 25 THEN 'strong'
            WHEN (CASE WHEN revenue > 0 THEN profit / revenue * 100.0 ELSE 0.0 END) >= 15 THEN 'good'
            ELSE 'low' END AS band
FROM t
