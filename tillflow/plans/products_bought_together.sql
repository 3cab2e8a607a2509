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
baskets AS (
  SELECT list_distinct(list(product_id)) AS products FROM lines
  WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY customer_id, store_id, CAST(ts AS DATE)
),
total AS (SELECT count(*) AS n FROM baskets),
sold AS (SELECT product, count(*) AS n FROM (SELECT unnest(products) AS product FROM baskets) GROUP BY 1)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets, a.n AS baskets_a, b.n AS baskets_b,
       count(*)::DOUBLE * total.n / (a.n * b.n) AS lift
FROM baskets JOIN sold a ON list_contains(products, a.product) JOIN sold b ON list_contains(products, b.product)
CROSS JOIN total
WHERE a.product < b.product
GROUP BY a.product, b.product, a.n, b.n, total.n
