-- The distinct top-level keys of every message, each with its last value.
SELECT topic, partition_no, offset_no, received_at, entry.key,
       entry.value ->> '$' AS text,
       CASE entry.type
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
       END AS kind,
       entry.type IN ('BIGINT', 'UBIGINT') AS is_integer
FROM {{message_objects}} AS messages, json_each(messages.object) AS entry
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, offset_no, entry.key ORDER BY entry.id DESC) = 1
