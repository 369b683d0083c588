WITH once AS (SELECT DISTINCT * FROM sittings), breaks AS (
    SELECT *,
           taken_at > lag(taken_at) OVER (PARTITION BY student_id ORDER BY taken_at) + INTERVAL 60 MINUTE AS after_break
    FROM once WHERE student_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY student_id ORDER BY taken_at) AS session_no FROM breaks
)
SELECT student_id, min(taken_at) AS first_taken_at, max(taken_at) AS last_taken_at, count(*) AS n_sittings,
       avg(score) AS mean_score
FROM numbered
GROUP BY student_id, session_no
