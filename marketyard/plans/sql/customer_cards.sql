-- Every profile row with every card row of the same user; profiles without cards keep null card fields.
SELECT u.user_id, u.source_file AS user_source_file, u.source_row AS user_source_row, u.name,
       c.source_file AS card_source_file, c.source_row AS card_source_row, c.credit_card_number, c.issuing_bank
FROM user_data u LEFT JOIN user_credit_card c ON u.user_id = c.user_id
