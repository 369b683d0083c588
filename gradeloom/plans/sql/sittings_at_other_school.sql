WITH enrolled AS (
    SELECT sitting_id, sittings.student_id, sittings.school_id,
           CASE WHEN correction_id IS NULL THEN students.school_id
                WHEN change_kind = 'upsert' THEN corrections.school_id END AS enrolled_school_id,
           correction_id
    FROM sittings
    LEFT JOIN students ON students.student_id = sittings.student_id
    LEFT JOIN corrections ON corrections.student_id = sittings.student_id
                         AND change_kind IN ('upsert', 'delete') AND changed_at <= taken_at
    QUALIFY row_number() OVER (PARTITION BY sitting_id ORDER BY changed_at DESC, correction_id DESC) = 1
)
SELECT * FROM enrolled WHERE school_id <> enrolled_school_id
