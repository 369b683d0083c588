WITH marked AS (SELECT DISTINCT * FROM sittings WHERE student_id IS NOT NULL AND score IS NOT NULL)
SELECT student_id, subject, count(*) AS n_attempts, max(score) AS best_score,
       last(score ORDER BY taken_at, sitting_id) AS latest_score, max(taken_at) AS latest_taken_at,
       min(taken_at) FILTER (score >= 60) AS first_passed_at
FROM marked
GROUP BY student_id, subject
