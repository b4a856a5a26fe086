-- Products, and dealers whose flag is Y or NULL.
SELECT (SELECT COUNT(*) FROM products) AS "totalProducts",
       (SELECT COUNT(*) FROM dealers WHERE active_flag = 'Y' OR active_flag IS NULL) AS "totalActiveDealer"
