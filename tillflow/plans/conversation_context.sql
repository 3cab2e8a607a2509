WITH once AS (
  SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text FROM chat_messages
),
recent AS (
  SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS r FROM once
)
SELECT conv_id, CAST(count(*) AS INTEGER) AS messages,
       string_agg(CASE WHEN role = 'user' THEN 'User: ' || text
                       ELSE 'Assistant: ' || CASE WHEN length(text) > 200 THEN substr(text, 1, 200) || '...' ELSE text END END,
                  chr(10) ORDER BY turn) AS context
FROM recent WHERE r <= 6 GROUP BY conv_id
