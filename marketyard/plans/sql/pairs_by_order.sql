-- Each price row with the product row at the same position within its order.
WITH p AS (
  SELECT order_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         TRY_CAST(NULLIF(regexp_replace(quantity, '[^0-9]', '', 'g'), '') AS INTEGER) AS quantity,
         CAST(row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS INTEGER) AS k
  FROM line_item_data_prices
), q AS (
  SELECT order_id, product_id, product_name,
         CAST(row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS INTEGER) AS k
  FROM line_item_data_products
)
SELECT p.order_id, p.k, p.price, p.quantity, q.product_id, q.product_name FROM p LEFT JOIN q ON p.order_id = q.order_id AND p.k = q.k
