WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
)
SELECT test_prep, subject, count(*) AS n_rows, count(score) AS n_scored, sum(score)::BIGINT AS sum_score,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM results
GROUP BY test_prep, subject
