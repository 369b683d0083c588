WITH levels AS (
    SELECT student_id, subject, floor(avg(score))::BIGINT AS practice_level
    FROM (SELECT DISTINCT * FROM sittings WHERE score IS NOT NULL)
    GROUP BY ALL
), finals AS (
    FROM students
    UNPIVOT (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), results AS (
    SELECT subject, practice_level AS own_level, score < 60 AS failed
    FROM finals JOIN levels USING (student_id, subject)
)
SELECT subject, practice_level,
    count(*) FILTER (own_level <= practice_level) AS n_warned,
    count(*) FILTER (own_level <= practice_level AND failed) AS n_caught,
    n_caught / n_warned AS "precision",
    n_caught / nullif(count(*) FILTER (failed), 0) AS recall
FROM (SELECT DISTINCT subject, own_level AS practice_level FROM results) JOIN results USING (subject)
GROUP BY subject, practice_level
