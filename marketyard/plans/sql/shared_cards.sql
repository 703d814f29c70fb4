-- Card numbers (ASCII digits only) registered by two or more users.
WITH c AS (
  SELECT NULLIF(regexp_replace(credit_card_number, '[^0-9]', '', 'g'), '') AS card_number, user_id FROM user_credit_card
)
SELECT card_number, count(DISTINCT user_id) AS users, min(user_id) AS first_user, max(user_id) AS last_user
FROM c WHERE card_number IS NOT NULL AND user_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
