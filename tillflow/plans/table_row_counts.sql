SELECT 'assistant_answers' AS table_name, count(*) AS row_count FROM assistant_answers
UNION ALL SELECT 'chart_values', count(*) FROM chart_values
UNION ALL SELECT 'chat_messages', count(*) FROM chat_messages
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'pos_transactions', count(*) FROM pos_transactions
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'stock_levels', count(*) FROM stock_levels
UNION ALL SELECT 'store_grants', count(*) FROM store_grants
UNION ALL SELECT 'stores', count(*) FROM stores
