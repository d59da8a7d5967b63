WITH written AS (
    SELECT 'trades' AS topic, partition_no, offset_no, 1 AS row_count FROM {{trade_stream_ingest}}
    UNION ALL
    SELECT 'prices', partition_no, offset_no, count(*) FROM {{price_stream_ingest}} GROUP BY ALL
)
SELECT topic, partition_no, date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       coalesce(sum(row_count), 0)::BIGINT AS rows_written, count(*) FILTER (row_count IS NULL) AS unused_messages,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset
FROM {{topic_messages}} LEFT JOIN written USING (topic, partition_no, offset_no)
GROUP BY ALL
