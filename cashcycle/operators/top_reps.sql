-- Twelve rep names with the highest sales.
WITH g AS (
  SELECT COALESCE(e.name, 'Unassigned') AS rdm_name, COUNT(*) AS orders, SUM(o.amount) AS sales,
         SUM(o.outstanding) AS outstanding
  FROM dealer_orders o LEFT JOIN employees e ON e.id = o.employee_id GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, orders DESC, rdm_name) AS INTEGER) AS rank, *
FROM g ORDER BY sales DESC, orders DESC, rdm_name LIMIT 12
