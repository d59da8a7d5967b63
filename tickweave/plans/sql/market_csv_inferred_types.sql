WITH cells AS (
    SELECT file_name, line_no, line_text, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS cell
    FROM {{split_lines}}
), columns AS (
    SELECT file_name, column_no, header.cell AS column_name, count(body.cell) AS value_count,
           CASE
               WHEN count(body.cell) = 0 THEN 'empty'
               WHEN bool_and(regexp_full_match(trim(body.cell, ' '), '[+-]?\d+')) THEN 'integer'
               WHEN bool_and(regexp_full_match(trim(body.cell, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                   THEN 'double'
               ELSE 'string'
           END AS inferred_type,
           CASE WHEN column_no <= 5 THEN 'string' WHEN column_no <= 8 THEN 'double' END AS declared_type
    FROM (FROM cells WHERE line_no = 1) AS header
    LEFT JOIN (FROM cells WHERE line_no > 1 AND trim(line_text, ' ') <> '') AS body USING (file_name, column_no)
    GROUP BY file_name, column_no, header.cell
)
SELECT *, inferred_type IS DISTINCT FROM declared_type AS departs FROM columns
