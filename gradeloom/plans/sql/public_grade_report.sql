WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), graded AS (
    SELECT *, (SELECT grade FROM grade_scale WHERE lo <= score AND score < hi ORDER BY lo DESC, grade LIMIT 1) AS grade
    FROM results
), cells AS (
    SELECT school_id, subject, grade, count(*) AS n
    FROM graded WHERE school_id IS NOT NULL AND grade IS NOT NULL GROUP BY ALL
), flagged AS (
    SELECT *, n < 5 OR (
        count(*) FILTER (n < 5) OVER (PARTITION BY school_id, subject) = 1
        AND row_number() OVER (PARTITION BY school_id, subject, n < 5 ORDER BY n, grade) = 1
    ) AS suppressed
    FROM cells
)
SELECT school_id, subject, grade, CASE WHEN NOT suppressed THEN n END AS n_students, suppressed FROM flagged
