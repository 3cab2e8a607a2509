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
  SELECT p.category, l.total_amount, l.quantity, l.quantity * p.base_cost AS cost,
         l.total_amount - l.quantity * p.base_cost AS profit
  FROM lines l JOIN products p ON l.product_id = p.product_id
  WHERE p.category IS NOT NULL
),
r AS (
  SELECT category,
         round_even(coalesce(sum(total_amount), 0), 2) AS rev,
         round_even(coalesce(sum(cost), 0), 2) AS cost,
         round_even(coalesce(sum(profit), 0), 2) AS profit,
         round_even(coalesce(sum(quantity), 0), 2) AS units
  FROM lp GROUP BY category
)
SELECT category, CAST(rev AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS cost, CAST(profit AS DOUBLE) AS profit,
       CAST(units AS DOUBLE) AS units,
       CASE WHEN rev <> 0 THEN CAST(round_even(CAST(profit AS DECIMAL(38,10)) * 100 / rev, 1) AS DOUBLE) END AS margin_pct
FROM r
