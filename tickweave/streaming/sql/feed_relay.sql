SELECT topic, partition_no, offset_no, octet_length(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM {{topic_messages}}
