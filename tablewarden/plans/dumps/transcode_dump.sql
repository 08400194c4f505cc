WITH
-- include plans/dumps/routed_lines.sql
SELECT dump_id, line_no, encoding, text,
       (len(string_split(text, chr(65533))) - 1)::INT AS n_replacement,
       (len(string_split(latin1, chr(239) || chr(191) || chr(189))) - 1)::INT AS n_lost
FROM marked
