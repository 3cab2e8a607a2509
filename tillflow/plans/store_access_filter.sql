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
users AS (SELECT username, bool_or(role = 'business_owner') AS is_owner FROM store_grants GROUP BY username),
mgr AS (SELECT DISTINCT username, store_id FROM store_grants WHERE role = 'store_manager' AND store_id IS NOT NULL),
seen AS (
  SELECT m.username, count(*) AS n, sum(l.total_amount) AS rev
  FROM mgr m JOIN lines l ON l.store_id = m.store_id GROUP BY m.username
),
everything AS (SELECT count(*) AS n, sum(total_amount) AS rev FROM lines)
SELECT u.username, u.is_owner,
       CAST(CASE WHEN u.is_owner THEN e.n ELSE coalesce(s.n, 0) END AS BIGINT) AS visible_lines,
       CAST(coalesce(CASE WHEN u.is_owner THEN e.rev ELSE s.rev END, 0) AS DOUBLE) AS visible_revenue
FROM users u LEFT JOIN seen s ON u.username = s.username CROSS JOIN everything e
