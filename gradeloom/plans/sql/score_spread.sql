WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), subjects (subject) AS (VALUES ('math'), ('reading'), ('writing'))
SELECT subject, count(score) AS n_scored, quantile_cont(score::DOUBLE, 0.25) AS q1,
       quantile_cont(score::DOUBLE, 0.5) AS median_score, quantile_cont(score::DOUBLE, 0.75) AS q3,
       stddev_samp(score) AS std_dev
FROM subjects LEFT JOIN results USING (subject)
GROUP BY subject
