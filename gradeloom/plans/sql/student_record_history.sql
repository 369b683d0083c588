WITH states AS (
    SELECT DISTINCT student_id, changed_at, correction_id,
           CASE WHEN change_kind = 'upsert'
                THEN struct_pack(school_id, math_score, reading_score, writing_score) END AS state
    FROM corrections WHERE change_kind IN ('upsert', 'delete')
    UNION ALL
    SELECT student_id, NULL, NULL, struct_pack(school_id, math_score, reading_score, writing_score) FROM students
), turning_points AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY student_id ORDER BY changed_at NULLS FIRST, correction_id)
)
SELECT student_id, (count(state) OVER in_order)::INT AS version_no, state.school_id, state.math_score,
       state.reading_score, state.writing_score, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM turning_points
WINDOW in_order AS (PARTITION BY student_id ORDER BY changed_at NULLS FIRST, correction_id)
QUALIFY state IS NOT NULL
