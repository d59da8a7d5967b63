SELECT file_name, snapshot_date,
       bool_or(line_no = 1 AND len(fields) = 8) AS header_ok,
       count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND len(fields) < 8) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > 8) AS long_lines,
       count(*) FILTER (is_data AND len(bad_numbers) > 0) AS bad_number_lines,
       count(*) FILTER (is_data) - count(DISTINCT line_text) FILTER (is_data) AS repeated_lines
FROM (
    SELECT *, line_no > 1 AND trim(line_text, ' ') <> '' AS is_data,
           list_filter(
               fields[6:8], lambda field: field IS NOT NULL AND NOT coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false)
           ) AS bad_numbers
    FROM {{split_lines}}
)
GROUP BY ALL
