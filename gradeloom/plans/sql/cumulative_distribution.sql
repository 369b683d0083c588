WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), counts AS (
    SELECT subject, score, score::BIGINT AS value, count(*) AS n_students
    FROM results WHERE score IS NOT NULL GROUP BY subject, score
)
SELECT subject, score, n_students, (sum(n_students) OVER upwards)::BIGINT AS n_at_or_below,
       (sum(n_students) OVER (upwards RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING))::BIGINT AS n_within_band,
       value - lag(value) OVER upwards AS gap_below, lead(value) OVER upwards - value AS gap_above
FROM counts
WINDOW upwards AS (PARTITION BY subject ORDER BY value)
