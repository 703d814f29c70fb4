-- Catalogue rows with empty text, NA-like tokens and NaN as null.
SELECT source_file, source_row,
  CASE WHEN product_id = '' OR upper(trim(product_id)) IN ('NA','N/A','NAN','NAT','NULL','NONE') THEN NULL ELSE product_id END AS product_id,
  CASE WHEN product_name = '' OR upper(trim(product_name)) IN ('NA','N/A','NAN','NAT','NULL','NONE') THEN NULL ELSE product_name END AS product_name,
  CASE WHEN product_type = '' OR upper(trim(product_type)) IN ('NA','N/A','NAN','NAT','NULL','NONE') THEN NULL ELSE product_type END AS product_type,
  CASE WHEN isnan(price) THEN NULL ELSE price END AS price
FROM product_list
