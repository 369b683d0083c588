WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), deciles AS (
    SELECT subject, test_prep, unnest([10, 20, 30, 40, 50, 60, 70, 80, 90]) AS percentile,
           unnest(quantile_cont(score::DOUBLE, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS value
    FROM results
    WHERE score IS NOT NULL AND test_prep IN ('completed', 'none')
    GROUP BY subject, test_prep
)
SELECT subject, percentile, max(value) FILTER (test_prep = 'completed') AS score_completed,
       max(value) FILTER (test_prep = 'none') AS score_none, score_completed - score_none AS gap
FROM deciles
GROUP BY subject, percentile
