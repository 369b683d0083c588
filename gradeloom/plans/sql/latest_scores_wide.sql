WITH marked AS (SELECT DISTINCT * FROM sittings WHERE student_id IS NOT NULL AND score IS NOT NULL)
SELECT student_id,
       last(score ORDER BY taken_at, sitting_id) FILTER (subject = 'math') AS math_score,
       last(score ORDER BY taken_at, sitting_id) FILTER (subject = 'reading') AS reading_score,
       last(score ORDER BY taken_at, sitting_id) FILTER (subject = 'writing') AS writing_score,
       count(*) AS n_sittings, max(taken_at) AS last_taken_at
FROM marked
WHERE subject IN ('math', 'reading', 'writing')
GROUP BY student_id
