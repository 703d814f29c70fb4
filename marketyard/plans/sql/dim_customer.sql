-- The customer dimension: latest profile per user with the user's latest card, two dates parsed.
WITH u AS (
  SELECT * FROM user_data
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY source_file DESC, source_row DESC) = 1
), c AS (
  SELECT user_id, credit_card_number, issuing_bank FROM user_credit_card
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY source_file DESC, source_row DESC) = 1
), t AS (
  SELECT u.*, trim(u.creation_date) AS cd, trim(u.birthdate) AS bd, c.credit_card_number, c.issuing_bank
  FROM u LEFT JOIN c USING (user_id)
)
SELECT user_id, name,
  CASE WHEN regexp_full_match(cd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(cd, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(cd, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(cd, '%Y-%m-%dT%H:%M:%S')
       WHEN regexp_full_match(cd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(cd, '%Y-%m-%d')
       WHEN regexp_full_match(cd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(cd, '%m/%d/%Y') END AS creation_date,
  street, state, city, country,
  CAST(CASE WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(bd, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(bd, '%Y-%m-%dT%H:%M:%S')
       WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(bd, '%Y-%m-%d')
       WHEN regexp_full_match(bd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(bd, '%m/%d/%Y') END AS DATE) AS birthdate,
  gender, device_address, user_type, CAST(NULL AS VARCHAR) AS job_title, CAST(NULL AS VARCHAR) AS job_level,
  credit_card_number, issuing_bank
FROM t
