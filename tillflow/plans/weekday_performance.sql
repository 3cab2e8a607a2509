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
per AS (
  SELECT CAST(isodow(ts) - 1 AS INTEGER) AS weekday_no, strftime(ts, '%A') AS weekday,
         CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_amount, count(*) AS line_count
  FROM lines WHERE total_amount IS NOT NULL GROUP BY 1, 2
)
SELECT weekday_no, weekday, avg_amount, line_count,
       row_number() OVER (ORDER BY avg_amount DESC, weekday_no) = 1 AS is_best
FROM per
