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
history AS (
  SELECT store_id, product_id, row_number() OVER s AS place, count(*) OVER (PARTITION BY store_id, product_id) AS n,
         quantity::DOUBLE AS quantity, NULL::INTEGER AS step
  FROM lines WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  WINDOW s AS (PARTITION BY store_id, product_id ORDER BY ts, transaction_id, loaded_at)
),
continued AS (
  FROM history
  UNION ALL
  SELECT store_id, product_id, n + i, n, quantity, CAST(i AS INTEGER) FROM history, range(1, 181) t(i) WHERE place = n
),
lagged AS (
  SELECT store_id, product_id, step, lag(quantity, 1) OVER s AS lag_1, lag(quantity, 7) OVER s AS lag_7,
         avg(quantity) OVER p AS rolling_mean_7, stddev_samp(quantity) OVER p AS rolling_std_7
  FROM continued
  WINDOW s AS (PARTITION BY store_id, product_id ORDER BY place),
         p AS (PARTITION BY store_id, product_id ORDER BY place ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
dated AS (SELECT *, (SELECT max(CAST(ts AS DATE)) FROM lines) + step AS d FROM lagged WHERE step IS NOT NULL)
SELECT store_id, product_id, CAST(d AS TIMESTAMP) AS date, step, lag_1, lag_7, rolling_mean_7, rolling_std_7,
       year(d) AS year, month(d) AS month, day(d) AS day, isodow(d) - 1 AS dayofweek, quarter(d) AS quarter,
       CAST(isodow(d) >= 6 AS INTEGER) AS is_weekend, CAST(day(d) = 1 AS INTEGER) AS is_month_start,
       CAST(d = last_day(d) AS INTEGER) AS is_month_end, store_rows
FROM dated JOIN (SELECT store_id, count(*) AS store_rows FROM lines GROUP BY 1) USING (store_id)
