WITH marked AS (SELECT DISTINCT * FROM sittings WHERE student_id IS NOT NULL AND score IS NOT NULL), islands AS (
    SELECT *, lead(taken_at) OVER in_order AS next_taken_at, count(*) FILTER (score >= 60) OVER in_order AS passes
    FROM marked
    WINDOW in_order AS (PARTITION BY student_id, subject ORDER BY taken_at, sitting_id)
)
SELECT first(sitting_id ORDER BY taken_at, sitting_id) AS first_sitting_id, student_id, subject,
       list(taken_at ORDER BY taken_at)[3] AS raised_at, count(*) AS run_length,
       last(next_taken_at ORDER BY taken_at, sitting_id) AS cleared_at
FROM islands
WHERE score < 60
GROUP BY student_id, subject, passes
HAVING run_length >= 3
