-- Days past the recovery date at 2026-04-01 09:30, rounded up.
SELECT id, CAST(CASE WHEN recovery_due_date IS NULL THEN 0
            ELSE greatest(ceil(epoch(TIMESTAMP '2026-04-01 09:30:00' - CAST(recovery_due_date AS TIMESTAMP)) / 86400.0), 0) END AS INTEGER) AS overdue_days
FROM dealer_orders
