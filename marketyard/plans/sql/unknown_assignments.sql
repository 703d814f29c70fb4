-- Order assignments naming merchants or staff missing from their families.
WITH t AS (
  SELECT source_file, source_row, order_id, merchant_id, staff_id,
         merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchant_data WHERE merchant_id IS NOT NULL) AS unknown_merchant,
         staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff_data WHERE staff_id IS NOT NULL) AS unknown_staff
  FROM order_with_merchant_data
)
SELECT * FROM t WHERE unknown_merchant OR unknown_staff
