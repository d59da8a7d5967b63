SELECT file_name, max(created_at) AS created_at, count(*) AS line_count,
       sum(strlen(line_text) + 1)::BIGINT AS size_bytes, max(created_at) + INTERVAL 48 HOUR AS expires_at,
       expires_at <= (SELECT max(created_at) FROM market_csv_lines) AS expired
FROM market_csv_lines
GROUP BY file_name
