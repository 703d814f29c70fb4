-- The product catalogue family, every row once and unchanged.
SELECT product_id, product_name, product_type, price, source_file, source_row FROM product_list
