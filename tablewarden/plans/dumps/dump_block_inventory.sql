WITH
-- include plans/dumps/routed_lines.sql
SELECT b.dump_id, header_line_no, table_name, len(header_columns)::INT AS n_columns, closing_line_no,
       count(line_no) AS n_lines,
       coalesce(sum(octet_length(raw)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (len(string_split(latin1, chr(9))) <> len(header_columns)) AS n_misshapen
FROM blocks b
LEFT JOIN decoded d
       ON d.dump_id = b.dump_id AND line_no > header_line_no AND line_no < coalesce(next_marker, 9223372036854775807)
GROUP BY ALL
