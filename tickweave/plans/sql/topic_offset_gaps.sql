SELECT topic, partition_no, lag(offset_no) OVER line + 1 AS first_missing, offset_no - 1 AS last_missing,
       last_missing - first_missing + 1 AS lost_messages,
       lag(received_at) OVER line AS before_at, received_at AS after_at
FROM {{topic_messages}}
WINDOW line AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY lost_messages > 0
