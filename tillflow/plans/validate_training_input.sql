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
ok AS (SELECT count(*) AS good_time, count(quantity) AS usable FROM lines)
SELECT (SELECT count(*) FROM pos_transactions) AS total_rows,
       (SELECT count(*) FROM pos_transactions) - good_time AS bad_time_rows,
       (SELECT count(*) FROM pos_transactions WHERE quantity IS NULL) AS null_target_rows,
       usable AS usable_rows,
       usable >= 10 AS is_valid
FROM ok
