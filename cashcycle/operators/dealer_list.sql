-- Dealer master as listed on screen.
SELECT id, CASE WHEN dealer_code IS NULL OR dealer_code = '' THEN 'Deal' || CAST(id AS VARCHAR) ELSE dealer_code END AS display_code,
       dealer_name, dealer_name AS name, phone, phone AS mobile,
       CASE WHEN party_type = 'NON_PACS' THEN 'Non-PACS' ELSE 'PACS' END AS party_label,
       address, district, state, credit_limit,
       CASE WHEN active_flag IS NULL OR active_flag = '' THEN 'Y' ELSE active_flag END AS active_flag, total_selling_bags
FROM dealers
