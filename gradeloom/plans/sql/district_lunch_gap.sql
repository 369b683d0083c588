WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), cohorts AS (
    SELECT district_id, subject, lunch, count(*) AS n, avg(score) AS mean, avg((score >= 60)::INT) AS pass_rate,
           if(min(score) < max(score), var_samp(score), 0) AS variance
    FROM results JOIN schools USING (school_id)
    WHERE score IS NOT NULL
    GROUP BY district_id, subject, lunch
    HAVING n >= 2
)
SELECT district_id, subject, a.n AS n_a, b.n AS n_b, a.mean - b.mean AS gap,
       gap / nullif(sqrt(((a.n - 1) * a.variance + (b.n - 1) * b.variance) / (a.n + b.n - 2)), 0) AS effect_size,
       a.pass_rate - b.pass_rate AS pass_gap
FROM cohorts a JOIN cohorts b USING (district_id, subject)
WHERE a.lunch = 'standard' AND b.lunch = 'free/reduced'
