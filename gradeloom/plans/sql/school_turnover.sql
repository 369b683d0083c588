WITH states AS (
    SELECT DISTINCT student_id, changed_at, correction_id,
           CASE WHEN change_kind = 'upsert' THEN school_id END AS school, math_score
    FROM corrections WHERE change_kind IN ('upsert', 'delete')
    UNION ALL
    SELECT student_id, NULL, NULL, school_id, math_score FROM students
), moves AS (
    SELECT *, lag(school) OVER in_order AS school_before, lag(math_score) OVER in_order AS score_before
    FROM states
    WINDOW in_order AS (PARTITION BY student_id ORDER BY changed_at NULLS FIRST, correction_id)
    QUALIFY changed_at IS NOT NULL AND school IS DISTINCT FROM school_before
), ends AS (
    SELECT school AS school_id, math_score, true AS joined FROM moves
    UNION ALL
    SELECT school_before, score_before, false FROM moves
)
SELECT school_id, count(*) FILTER (joined) AS n_joined, count(*) FILTER (NOT joined) AS n_left,
       avg(math_score) FILTER (joined) AS mean_joined, avg(math_score) FILTER (NOT joined) AS mean_left
FROM ends
WHERE school_id IS NOT NULL
GROUP BY school_id
