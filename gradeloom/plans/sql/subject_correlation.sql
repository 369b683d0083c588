WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), points AS (
    SELECT a.subject AS subject_x, b.subject AS subject_y, a.score AS x, b.score AS y
    FROM results a JOIN results b USING (student_id)
    WHERE x IS NOT NULL AND y IS NOT NULL
), pairs (subject_x, subject_y) AS (VALUES ('math', 'reading'), ('math', 'writing'), ('reading', 'writing'))
SELECT subject_x, subject_y, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS pearson_r,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM pairs LEFT JOIN points USING (subject_x, subject_y)
GROUP BY subject_x, subject_y
