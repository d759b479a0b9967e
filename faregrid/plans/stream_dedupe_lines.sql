-- First delivery of every distinct line value.
SELECT value, arg_min(file_name, (arrived_at, file_name, line_no)) AS file_name,
       arg_min(line_no, (arrived_at, file_name, line_no)) AS line_no
FROM search_lines GROUP BY value
