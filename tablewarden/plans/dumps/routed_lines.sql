-- Shared steps: each dump line with its text, and the block that it lies in.
decoded AS (
    SELECT dump_id, line_no, raw,
           coalesce(array_to_string(
               list_transform(regexp_extract_all(hex(raw), '..'), lambda byte: chr(('0x' || byte)::INT)), ''), ''
           ) AS latin1,
           if(bool_or(raw = encode('SET client_encoding = ''LATIN1'';')) OVER (PARTITION BY dump_id),
              'ISO-8859-1', 'UTF-8') AS encoding
    FROM dump_lines
),
marked AS (
    SELECT *, if(encoding = 'UTF-8', try(decode(raw)), latin1) AS text,
           regexp_full_match(latin1, 'COPY (\w+|"\w+") \((\w+|"\w+")(, (\w+|"\w+"))*\) FROM stdin;') AS is_header,
           latin1 = '\.' AS is_end
    FROM decoded
),
blocks AS (
    SELECT dump_id, line_no AS header_line_no,
           replace(split_part(latin1, ' ', 2), '"', '') AS table_name,
           string_split(replace(regexp_extract(latin1, '\((.*)\)', 1), '"', ''), ', ') AS header_columns,
           lead(line_no) OVER markers AS next_marker,
           if(lead(is_end) OVER markers, next_marker, NULL) AS closing_line_no
    FROM marked
    WHERE is_header OR is_end
    WINDOW markers AS (PARTITION BY dump_id ORDER BY line_no)
    QUALIFY is_header
),
data_lines AS (
    SELECT dump_id, line_no, raw, text, header_line_no, table_name, header_columns
    FROM marked JOIN blocks USING (dump_id)
    WHERE line_no > header_line_no AND (line_no < next_marker OR next_marker IS NULL)
)
