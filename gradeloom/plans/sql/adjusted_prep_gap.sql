WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), strata AS (
    SELECT subject,
           count(score) FILTER (test_prep = 'completed') AS n_a, sum(score) FILTER (test_prep = 'completed') AS sum_a,
           count(score) FILTER (test_prep = 'none') AS n_b, sum(score) FILTER (test_prep = 'none') AS sum_b
    FROM results
    GROUP BY subject, school_id, lunch, parent_education
    HAVING n_a > 0 AND n_b > 0
), subjects (subject) AS (VALUES ('math'), ('reading'), ('writing'))
SELECT subject, count(n_a) AS n_strata, coalesce(sum(n_a), 0)::BIGINT AS n_completed,
       coalesce(sum(n_b), 0)::BIGINT AS n_none, sum(n_a * (sum_a / n_a - sum_b / n_b)) / sum(n_a) AS adjusted_gap,
       sum(sum_a) / sum(n_a) - sum(sum_b) / sum(n_b) AS pooled_gap
FROM subjects LEFT JOIN strata USING (subject)
GROUP BY subject
