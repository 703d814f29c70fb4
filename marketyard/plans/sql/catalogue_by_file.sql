-- The product dimension with the file whose row set each product (the latest row in source order).
SELECT product_id, product_name, product_type,
       CAST(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS VARCHAR) AS DECIMAL(10, 2)) AS price, source_file AS set_by_file
FROM product_list
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_file DESC, source_row DESC) = 1
