WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM students) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT column_name, count(name) AS n_rows, count(name) - count(value) AS n_null, count(DISTINCT value) AS n_distinct
FROM (SELECT column_name FROM (DESCRIBE students)) LEFT JOIN cells ON name = column_name
GROUP BY column_name
