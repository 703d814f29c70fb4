-- Order lines pairing every price row of an order with every product row of it, checked and numbered by order, i, j.
WITH p AS (
  SELECT order_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         TRY_CAST(NULLIF(regexp_replace(quantity, '[^0-9]', '', 'g'), '') AS INTEGER) AS quantity,
         row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS i
  FROM line_item_data_prices
), q AS (
  SELECT order_id, product_id, row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS j
  FROM line_item_data_products
), x AS (
  SELECT p.order_id, p.i, q.j, q.product_id, CAST(CAST(p.price AS VARCHAR) AS DECIMAL(10, 2)) AS price, p.quantity
  FROM p JOIN q ON p.order_id = q.order_id
  WHERE (q.product_id IS NULL OR q.product_id IN (SELECT product_id FROM product_list))
    AND p.order_id IN (SELECT order_id FROM order_with_merchant_data)
)
SELECT row_number() OVER (ORDER BY order_id, i, j) AS line_item_id, order_id, product_id, price, quantity FROM x
