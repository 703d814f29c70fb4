-- The staff dimension: missing markers as null, rows with a bad creation date left out, latest row per staff member.
WITH n AS (
  SELECT staff_id, source_file, source_row,
    CASE WHEN name = '' OR upper(trim(name)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE name END AS name,
    CASE WHEN job_level = '' OR upper(trim(job_level)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE job_level END AS job_level,
    CASE WHEN street = '' OR upper(trim(street)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE street END AS street,
    CASE WHEN state = '' OR upper(trim(state)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE state END AS state,
    CASE WHEN city = '' OR upper(trim(city)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE city END AS city,
    CASE WHEN country = '' OR upper(trim(country)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE country END AS country,
    CASE WHEN contact_number = '' OR upper(trim(contact_number)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE contact_number END AS contact_number,
    CASE WHEN creation_date = '' OR upper(trim(creation_date)) IN ('N/A','NAT','NULL','NAN','NONE') THEN NULL ELSE creation_date END AS creation_date
  FROM staff_data
), t AS (
  SELECT *, {{timestamp_layouts}} AS ts FROM (SELECT *, trim(creation_date) AS __td FROM n)
)
SELECT staff_id, name, job_level, street, state, city, country, contact_number, ts AS creation_date
FROM t WHERE creation_date IS NULL OR ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY source_file DESC, source_row DESC) = 1
