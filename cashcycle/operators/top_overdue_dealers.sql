-- Ten dealer names owing the most as of 2026-04-01.
WITH g AS (
  SELECT COALESCE(d.dealer_name, 'Unknown Dealer') AS dealer_name, SUM(o.outstanding) AS total_due,
         SUM(CASE WHEN COALESCE(o.recovery_due_date, o.credit_due_date) < DATE '2026-04-01' THEN o.outstanding ELSE 0 END) AS overdue_due
  FROM dealer_orders o LEFT JOIN dealers d ON d.id = o.dealer_id WHERE o.outstanding > 0 GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_due DESC, dealer_name) AS INTEGER) AS rank, *
FROM g ORDER BY total_due DESC, dealer_name LIMIT 10
