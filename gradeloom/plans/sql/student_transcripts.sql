WITH deciding AS (
    SELECT * FROM corrections
    WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC, correction_id DESC) = 1
), records AS (
    SELECT student_id, school_id, math_score, reading_score, writing_score FROM deciding WHERE change_kind = 'upsert'
    UNION ALL
    SELECT student_id, school_id, math_score, reading_score, writing_score FROM students ANTI JOIN deciding USING (student_id)
), results AS (
    SELECT * FROM records UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), practice AS (
    SELECT student_id, subject, list(score ORDER BY taken_at, sitting_id) AS scores
    FROM (SELECT DISTINCT * FROM sittings WHERE score IS NOT NULL)
    GROUP BY student_id, subject
), enrolled AS (
    SELECT student_id, list_sort(list(DISTINCT roster_name)) AS names FROM rosters GROUP BY student_id
)
SELECT student_id, subject, school_name, score,
    (SELECT grade FROM grade_scale WHERE lo <= score AND score < hi ORDER BY lo DESC, grade LIMIT 1) AS grade,
    coalesce(scores, []) AS practice_scores, coalesce(names, []) AS roster_names
FROM results LEFT JOIN schools USING (school_id) LEFT JOIN practice USING (student_id, subject)
    LEFT JOIN enrolled USING (student_id)
