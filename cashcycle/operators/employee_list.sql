-- Employee master as listed on screen; codes padded to at least three digits.
SELECT id, CASE WHEN emp_code IS NULL OR emp_code = '' THEN 'Emp' ||
            CASE WHEN length(CAST(id AS VARCHAR)) < 3 THEN lpad(CAST(id AS VARCHAR), 3, '0') ELSE CAST(id AS VARCHAR) END
            ELSE emp_code END AS display_code,
       name, mobile, designation, region_district, zm_name, active_flag, created_at
FROM employees
