SELECT product_id, store_id, stock_id, stock_quantity, min_threshold, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, store_id ORDER BY updated_at DESC, stock_id DESC) AS r
  FROM stock_levels
  WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND updated_at IS NOT NULL
) WHERE r = 1
