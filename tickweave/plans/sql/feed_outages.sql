WITH messages AS {{topic_messages}}, silences AS (
    SELECT topic, lag(received_at) OVER (PARTITION BY topic ORDER BY received_at) AS silent_from,
           received_at AS silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
    FROM messages
    QUALIFY silent_seconds > 60
)
SELECT silences.*, count(received_at) AS other_feed_messages
FROM silences
LEFT JOIN messages ON messages.topic <> silences.topic AND received_at > silent_from AND received_at < silent_until
GROUP BY ALL
