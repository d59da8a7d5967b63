-- Every message with its payload as JSON text, or null unless that is a UTF-8 JSON object.
SELECT * EXCLUDE (text), CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
FROM (SELECT *, try(decode(payload)) AS text FROM {{topic_messages}})
