WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), practised AS (SELECT student_id, subject, count(DISTINCT sitting_id) AS n FROM sittings GROUP BY ALL)
SELECT subject,
       CASE WHEN n >= 12 THEN 12 WHEN n >= 6 THEN 6 WHEN n >= 3 THEN 3 WHEN n >= 1 THEN 1 ELSE 0 END AS min_sittings,
       count(*) AS n_students, avg(score) AS mean_score, avg((score >= 60)::INT) AS pass_rate
FROM results LEFT JOIN practised USING (student_id, subject)
WHERE score IS NOT NULL
GROUP BY subject, min_sittings
