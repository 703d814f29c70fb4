-- The merchant dimension: missing markers as null, rows with a bad creation date left out, latest row per merchant.
WITH n AS (
  SELECT merchant_id, source_file, source_row,
    CASE WHEN name = '' OR upper(trim(name)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE name END AS name,
    CASE WHEN creation_date = '' OR upper(trim(creation_date)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE creation_date END AS creation_date,
    CASE WHEN street = '' OR upper(trim(street)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE street END AS street,
    CASE WHEN state = '' OR upper(trim(state)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE state END AS state,
    CASE WHEN city = '' OR upper(trim(city)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE city END AS city,
    CASE WHEN country = '' OR upper(trim(country)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE country END AS country,
    CASE WHEN contact_number = '' OR upper(trim(contact_number)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE contact_number END AS contact_number
  FROM merchant_data
), p AS (
  SELECT *, trim(creation_date) AS cd FROM n
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(cd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(cd, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(cd, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(cd, '%Y-%m-%dT%H:%M:%S')
         WHEN regexp_full_match(cd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(cd, '%Y-%m-%d')
         WHEN regexp_full_match(cd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(cd, '%m/%d/%Y') END AS ts
  FROM p
)
SELECT merchant_id, name, ts AS creation_date, street, state, city, country, contact_number
FROM t WHERE creation_date IS NULL OR ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY source_file DESC, source_row DESC) = 1
