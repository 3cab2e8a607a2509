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
lagged AS (
  SELECT store_id, product_id, transaction_id, row_number() OVER s AS position,
         count(*) OVER (PARTITION BY store_id, product_id) AS n, coalesce(quantity::DOUBLE, 0) AS label,
         [coalesce(lag(quantity::DOUBLE, 1) OVER s, 0), coalesce(lag(quantity::DOUBLE, 7) OVER s, 0),
          coalesce(avg(quantity::DOUBLE) OVER p, 0), coalesce(stddev_samp(quantity::DOUBLE) OVER p, 0)] AS features
  FROM lines WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  WINDOW s AS (PARTITION BY store_id, product_id ORDER BY ts, transaction_id, loaded_at),
         p AS (PARTITION BY store_id, product_id ORDER BY ts, transaction_id, loaded_at ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
sized AS (SELECT *, greatest(least(10, n // 3), 2) AS size FROM lagged)
SELECT a.store_id, a.product_id, a.position, a.transaction_id, list(b.features ORDER BY b.position) AS window, a.label
FROM sized a JOIN sized b ON a.store_id = b.store_id AND a.product_id = b.product_id
 AND b.position BETWEEN a.position - a.size + 1 AND a.position
WHERE a.position >= a.size
GROUP BY a.store_id, a.product_id, a.position, a.transaction_id, a.label
