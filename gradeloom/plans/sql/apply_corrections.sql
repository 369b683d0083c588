WITH deciding AS (
    SELECT * FROM corrections
    WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC, correction_id DESC) = 1
)
SELECT student_id, school_id, gender, student_group, parent_education, lunch, test_prep,
       math_score, reading_score, writing_score, correction_id AS last_correction_id
FROM deciding WHERE change_kind = 'upsert'
UNION ALL
SELECT *, NULL FROM students ANTI JOIN deciding USING (student_id)
