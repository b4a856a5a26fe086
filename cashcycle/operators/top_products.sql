-- Ten product names with the highest sales.
WITH g AS (
  SELECT COALESCE(p.name, 'Product #' || CAST(o.product_id AS VARCHAR)) AS product_name,
         COUNT(*) AS orders, SUM(o.amount) AS sales
  FROM dealer_orders o LEFT JOIN products p ON p.id = o.product_id GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, product_name) AS INTEGER) AS rank, product_name, orders, sales
FROM g ORDER BY sales DESC, product_name LIMIT 10
