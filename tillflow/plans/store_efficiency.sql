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
names AS (
  SELECT store_id, max(store_name) AS store_name FROM stores WHERE store_id IS NOT NULL GROUP BY store_id
),
per AS (
  SELECT coalesce(n.store_name, 'Store ' || CAST(l.store_id AS VARCHAR)) AS store_display,
         coalesce(sum(l.total_amount), 0) AS rev,
         count(l.total_amount) AS cnt,
         min(l.ts) AS t0, max(l.ts) AS t1
  FROM lines l LEFT JOIN names n ON l.store_id = n.store_id
  WHERE l.store_id IS NOT NULL
  GROUP BY 1
),
cents AS (
  SELECT *, CAST(abs(rev) * 10000 AS HUGEINT) AS n_abs, CASE WHEN rev < 0 THEN -1 ELSE 1 END AS sgn FROM per
),
mean AS (
  SELECT *, CASE WHEN cnt > 0 THEN n_abs // (100 * cnt) END AS q,
            CASE WHEN cnt > 0 THEN n_abs - (n_abs // (100 * cnt)) * (100 * cnt) END AS r
  FROM cents
),
base AS (
  SELECT store_display,
         CAST(round_even(rev, 2) AS DOUBLE) AS total_revenue,
         CAST(cnt AS BIGINT) AS total_transactions,
         CASE WHEN cnt > 0 THEN sgn * CAST(q + CASE WHEN 2 * r > 100 * cnt OR (2 * r = 100 * cnt AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END AS avg_transaction,
         CAST(date_sub('day', t0, t1) + 1 AS INTEGER) AS active_days
  FROM mean
),
rates AS (
  SELECT *, total_revenue / active_days AS revenue_per_day,
            total_transactions / active_days AS transactions_per_day
  FROM base
),
maxima AS (
  SELECT max(revenue_per_day) AS m1, max(avg_transaction) AS m2, max(transactions_per_day) AS m3 FROM rates
)
SELECT store_display, total_revenue, total_transactions, avg_transaction, active_days,
       revenue_per_day, transactions_per_day,
       100.0 * (0.4 * revenue_per_day / nullif(m1, 0) + 0.3 * avg_transaction / nullif(m2, 0)
                + 0.3 * transactions_per_day / nullif(m3, 0)) AS efficiency_score
FROM rates CROSS JOIN maxima
