WITH periods AS (
    SELECT * FROM rosters
    WHERE roster_name = 'tutoring' AND joined_on IS NOT NULL AND (left_on IS NULL OR left_on >= joined_on)
), dated AS (
    SELECT *, (taken_at AT TIME ZONE 'UTC')::DATE AS day FROM sittings WHERE score IS NOT NULL
), phased AS (
    SELECT sitting_id, student_id, subject, score,
           CASE WHEN bool_or(day BETWEEN joined_on AND coalesce(left_on, day)) THEN 'during'
                WHEN bool_and(day < joined_on) THEN 'before'
                ELSE 'after' END AS phase
    FROM dated JOIN periods USING (student_id)
    GROUP BY sitting_id, student_id, subject, score
)
SELECT subject, phase, count(*) AS n_sittings, count(DISTINCT student_id) AS n_students, avg(score) AS mean_score
FROM phased
GROUP BY subject, phase
