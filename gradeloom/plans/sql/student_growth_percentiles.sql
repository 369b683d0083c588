WITH levels AS (
    SELECT student_id, subject, floor(avg(score))::BIGINT AS practice_level
    FROM (SELECT DISTINCT * FROM sittings WHERE score IS NOT NULL)
    GROUP BY ALL
), finals AS (
    FROM students
    UNPIVOT (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
)
SELECT student_id, school_id, subject, practice_level, score, count(*) OVER peers AS n_peers,
    50 * (rank() OVER by_score - 1 + count(*) OVER by_score) / count(*) OVER peers AS growth_percentile
FROM finals JOIN levels USING (student_id, subject)
WINDOW peers AS (PARTITION BY subject, practice_level),
    by_score AS (PARTITION BY subject, practice_level ORDER BY score)
