-- Landed and rejected line counts; together they are every delivered line.
SELECT (SELECT count(*) FROM landed_rows) AS landed_rows,
       (SELECT count(*) FROM rejected_lines) AS rejected_rows
