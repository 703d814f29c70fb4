-- Both feeds sorted by order then source order and paired row i with row i.
WITH p AS (
  SELECT row_number() OVER (ORDER BY order_id ASC NULLS LAST, source_file, source_row) - 1 AS row_index, order_id,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         TRY_CAST(NULLIF(regexp_replace(quantity, '[^0-9]', '', 'g'), '') AS INTEGER) AS quantity
  FROM line_item_data_prices
), q AS (
  SELECT row_number() OVER (ORDER BY order_id ASC NULLS LAST, source_file, source_row) - 1 AS row_index, order_id, product_id, product_name
  FROM line_item_data_products
)
SELECT p.row_index, p.order_id, p.price, p.quantity, q.product_id, q.product_name, q.order_id AS product_order_id
FROM p LEFT JOIN q USING (row_index)
