-- The product dimension: latest catalogue row per product in source order; price rounded half up.
SELECT product_id, product_name, product_type,
       CAST(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS VARCHAR) AS DECIMAL(10, 2)) AS price
FROM product_list
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_file DESC, source_row DESC) = 1
