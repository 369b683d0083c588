WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), quartiles AS (
    SELECT *, quantile_cont(score::DOUBLE, 0.25) OVER cohort AS q1, quantile_cont(score::DOUBLE, 0.75) OVER cohort AS q3
    FROM results
    WINDOW cohort AS (PARTITION BY school_id, subject)
)
SELECT student_id, subject, school_id, score, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM quartiles
WHERE score < low_fence OR score > high_fence
