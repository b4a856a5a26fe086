-- Product master as listed on screen.
SELECT id, CASE WHEN product_code IS NULL OR product_code = '' THEN 'Pro' || CAST(id AS VARCHAR) ELSE product_code END AS display_code,
       name, category, unit, hsn, mrp, rate, gst, active_qty, COALESCE(active_flag, 'Y') AS active_flag
FROM products
