-- Product lines naming a product that the catalogue does not hold.
SELECT source_file, source_row, order_id, product_id FROM line_item_data_products p
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_list WHERE product_id IS NOT NULL)
