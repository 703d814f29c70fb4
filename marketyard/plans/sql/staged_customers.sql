-- Rows staged for profiles and cards.
SELECT 'user_data' AS staged_table, (SELECT count(*) FROM user_data) AS rows
UNION ALL SELECT 'credit_card', (SELECT count(*) FROM user_credit_card)
