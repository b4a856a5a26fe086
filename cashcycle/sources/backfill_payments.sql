-- The older payment table in the current payment layout.
SELECT id, order_id, amount, COALESCE(mode, method) AS mode, CAST(NULL AS VARCHAR) AS reference_no, 'Paid' AS status,
       CAST(NULL AS VARCHAR) AS notes, COALESCE(date, payment_date) AS date
FROM legacy_payments
