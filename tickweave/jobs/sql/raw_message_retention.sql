SELECT topic, partition_no, count(*) FILTER (is_kept) AS kept, count(*) FILTER (NOT is_kept) AS dropped,
       coalesce(sum(octet_length(payload)) FILTER (is_kept), 0)::BIGINT AS kept_bytes,
       min(offset_no) FILTER (is_kept) AS earliest_offset, min(received_at) FILTER (is_kept) AS oldest_kept_at
FROM (SELECT *, received_at > max(received_at) OVER () - INTERVAL 24 HOUR AS is_kept FROM {{topic_messages}})
GROUP BY ALL
