WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), sides AS (
    SELECT subject, CASE WHEN test_prep = 'completed' THEN score END AS a,
           CASE WHEN test_prep = 'none' THEN score END AS b
    FROM results
), subjects (subject) AS (VALUES ('math'), ('reading'), ('writing'))
SELECT subject, count(a) AS n_a, count(b) AS n_b, avg(a) AS mean_a, avg(b) AS mean_b, mean_a - mean_b AS gap,
       sqrt(var_samp(a) / n_a + var_samp(b) / n_b) AS std_error
FROM subjects LEFT JOIN sides USING (subject)
GROUP BY subject
