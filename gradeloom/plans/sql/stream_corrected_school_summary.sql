WITH deciding AS (
    SELECT * FROM corrections
    WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC, correction_id DESC) = 1
), corrected AS (
    SELECT school_id, math_score FROM deciding WHERE change_kind = 'upsert'
    UNION ALL
    SELECT school_id, math_score FROM students ANTI JOIN deciding USING (student_id)
)
SELECT school_id, count(*) AS n_students, count(math_score) AS n_scored, count(*) FILTER (math_score >= 60) AS n_passed,
       avg(math_score) AS mean_score, max(math_score) AS max_score
FROM corrected
GROUP BY school_id
