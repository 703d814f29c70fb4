-- Product rows equal (id and name, nulls equal) to the previous row of the same order in source order.
WITH n AS (
  SELECT order_id, source_file, source_row, product_id, product_name,
         row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS k,
         lag(product_id) OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS p_id,
         lag(product_name) OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS p_name
  FROM line_item_data_products
)
SELECT order_id, source_file, source_row, product_id, CAST(k AS INTEGER) AS k FROM n
WHERE k > 1 AND product_id IS NOT DISTINCT FROM p_id AND product_name IS NOT DISTINCT FROM p_name
