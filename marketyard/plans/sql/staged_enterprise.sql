-- Rows staged for order assignments, merchants and staff.
SELECT 'order_merchant_data' AS staged_table, (SELECT count(*) FROM order_with_merchant_data) AS rows
UNION ALL SELECT 'merchant_data', (SELECT count(*) FROM merchant_data)
UNION ALL SELECT 'staff_data', (SELECT count(*) FROM staff_data)
