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
SELECT transaction_id, ts,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek, CAST(quarter(ts) AS INTEGER) AS quarter,
       CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) >= 6 AS INTEGER) AS is_weekend,
       CAST(day(ts) = 1 AS INTEGER) AS is_month_start,
       CAST(CAST(ts AS DATE) = last_day(ts) AS INTEGER) AS is_month_end,
       CAST(hour(ts) BETWEEN 8 AND 18 AS INTEGER) AS is_business_hours
FROM lines
