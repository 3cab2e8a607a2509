WITH sales AS (
  SELECT store_id, product_id, quantity, try_cast(replace(trim(ts), 'T', ' ') AS TIMESTAMP) AS ts
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS delivery FROM pos_transactions)
  WHERE delivery = 1
    AND regexp_full_match(trim(ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND substr(trim(ts), 12, 2) <= '23'
    AND try_cast(replace(trim(ts), 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
demand AS (
  SELECT store_id, product_id, greatest(sum(quantity)::DOUBLE, 0) / 30 AS daily_units FROM sales
  WHERE CAST(ts AS DATE) BETWEEN (SELECT max(CAST(ts AS DATE)) - 29 FROM sales) AND (SELECT max(CAST(ts AS DATE)) FROM sales)
  GROUP BY 1, 2
),
stock AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, store_id ORDER BY updated_at DESC, stock_id DESC) AS r
  FROM stock_levels WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND updated_at IS NOT NULL
),
plan AS (
  SELECT s.*, coalesce(d.daily_units, 0) AS daily_units
  FROM stock s LEFT JOIN demand d ON s.store_id = d.store_id AND s.product_id = d.product_id WHERE r = 1
)
SELECT store_id, product_id, stock_quantity, daily_units,
       CASE WHEN daily_units > 0 AND stock_quantity IS NOT NULL THEN greatest(stock_quantity::DOUBLE, 0) / daily_units END AS days_left,
       CASE WHEN stock_quantity IS NOT NULL
            THEN greatest(coalesce(min_threshold, 0)::DOUBLE + 30 * daily_units - stock_quantity::DOUBLE, 0) END AS order_quantity
FROM plan
