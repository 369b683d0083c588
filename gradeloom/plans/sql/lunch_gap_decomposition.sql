WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), centred AS (
    SELECT subject, lunch, score,
           (lunch = 'standard')::INT - avg((lunch = 'standard')::INT) OVER (PARTITION BY subject, school_id) AS x
    FROM results
    WHERE score IS NOT NULL AND school_id IS NOT NULL AND lunch IN ('standard', 'free/reduced')
)
SELECT subject, avg(score) FILTER (lunch = 'standard') - avg(score) FILTER (lunch = 'free/reduced') AS gap,
       sum(x * score) / nullif(sum(x * x), 0) AS within_gap, gap - within_gap AS between_gap
FROM centred
GROUP BY subject
