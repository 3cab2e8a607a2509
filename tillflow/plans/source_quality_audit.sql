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
SELECT 'pos_transactions' AS table_name, 'repeated_id' AS check_name, count(*) AS checked_rows, count(*) - count(DISTINCT transaction_id) AS failed_rows FROM pos_transactions
UNION ALL
SELECT 'products' AS table_name, 'repeated_id' AS check_name, count(*) AS checked_rows, count(*) - count(DISTINCT product_id) AS failed_rows FROM products
UNION ALL
SELECT 'stores' AS table_name, 'repeated_id' AS check_name, count(*) AS checked_rows, count(*) - count(DISTINCT store_id) AS failed_rows FROM stores
UNION ALL
SELECT 'pos_transactions' AS table_name, 'unknown_product' AS check_name, count(*) AS checked_rows, count(*) FILTER (product_id NOT IN (SELECT product_id FROM products)) AS failed_rows FROM pos_transactions WHERE product_id IS NOT NULL
UNION ALL
SELECT 'pos_transactions' AS table_name, 'unknown_store' AS check_name, count(*) AS checked_rows, count(*) FILTER (store_id NOT IN (SELECT store_id FROM stores)) AS failed_rows FROM pos_transactions WHERE store_id IS NOT NULL
UNION ALL
SELECT 'pos_transactions' AS table_name, 'unknown_customer' AS check_name, count(*) AS checked_rows, count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customers)) AS failed_rows FROM pos_transactions WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'pos_transactions' AS table_name, 'unknown_employee' AS check_name, count(*) AS checked_rows, count(*) FILTER (employee_id NOT IN (SELECT employee_id FROM employees)) AS failed_rows FROM pos_transactions WHERE employee_id IS NOT NULL
UNION ALL
SELECT 'stock_levels' AS table_name, 'unknown_product' AS check_name, count(*) AS checked_rows, count(*) FILTER (product_id NOT IN (SELECT product_id FROM products)) AS failed_rows FROM stock_levels WHERE product_id IS NOT NULL
UNION ALL
SELECT 'stock_levels' AS table_name, 'unknown_store' AS check_name, count(*) AS checked_rows, count(*) FILTER (store_id NOT IN (SELECT store_id FROM stores)) AS failed_rows FROM stock_levels WHERE store_id IS NOT NULL
UNION ALL
SELECT 'employees' AS table_name, 'unknown_store' AS check_name, count(*) AS checked_rows, count(*) FILTER (store_id NOT IN (SELECT store_id FROM stores)) AS failed_rows FROM employees WHERE store_id IS NOT NULL
UNION ALL
SELECT 'stores' AS table_name, 'unknown_location' AS check_name, count(*) AS checked_rows, count(*) FILTER (location_id NOT IN (SELECT location_id FROM locations)) AS failed_rows FROM stores WHERE location_id IS NOT NULL
UNION ALL
SELECT 'pos_transactions', 'bad_time', (SELECT count(*) FROM pos_transactions), (SELECT count(*) FROM pos_transactions) - (SELECT count(*) FROM lines)
UNION ALL
SELECT 'pos_transactions', 'amount_mismatch', count(*),
       count(*) FILTER (abs(total_amount - quantity * unit_price * (1 - coalesce(discount, 0)::DECIMAL(9,6))) > 0.01)
FROM pos_transactions WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
