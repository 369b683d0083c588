WITH labels AS (
    SELECT * FROM students UNPIVOT (label FOR attribute IN (gender, student_group, parent_education, lunch, test_prep))
), observed AS (
    SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, a.label AS label_a, b.label AS label_b, count(*) AS o
    FROM labels a JOIN labels b USING (student_id)
    WHERE a.attribute < b.attribute
    GROUP BY ALL
), row_totals AS (SELECT attribute_a, attribute_b, label_a, sum(o) AS row_total FROM observed GROUP BY ALL),
column_totals AS (SELECT attribute_a, attribute_b, label_b, sum(o) AS column_total FROM observed GROUP BY ALL),
cells AS (
    SELECT attribute_a, attribute_b, label_a, label_b, coalesce(o, 0) AS seen,
           row_total * column_total / sum(o) OVER (PARTITION BY attribute_a, attribute_b) AS expected
    FROM row_totals JOIN column_totals USING (attribute_a, attribute_b)
    LEFT JOIN observed USING (attribute_a, attribute_b, label_a, label_b)
), tested AS (
    SELECT attribute_a, attribute_b, sum(seen) AS n, count(DISTINCT label_a) AS r, count(DISTINCT label_b) AS c,
           CASE WHEN least(r, c) > 1 THEN sum((seen - expected) ^ 2 / expected) END AS chi_square
    FROM cells GROUP BY attribute_a, attribute_b
), names AS (SELECT unnest(['gender', 'student_group', 'parent_education', 'lunch', 'test_prep']) AS name),
pairs AS (SELECT a.name AS attribute_a, b.name AS attribute_b FROM names a JOIN names b ON a.name < b.name)
SELECT attribute_a, attribute_b, coalesce(n, 0)::BIGINT AS n_students, chi_square,
       nullif((r - 1) * (c - 1), 0) AS degrees_of_freedom, sqrt(chi_square / (n * (least(r, c) - 1))) AS cramers_v
FROM pairs LEFT JOIN tested USING (attribute_a, attribute_b)
