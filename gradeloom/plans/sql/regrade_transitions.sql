WITH deciding AS (
    SELECT * FROM corrections
    WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC, correction_id DESC) = 1
), compared AS (
    SELECT unnest(['math', 'reading', 'writing']) AS subject,
           unnest([s.math_score, s.reading_score, s.writing_score]) AS was,
           unnest([d.math_score, d.reading_score, d.writing_score]) AS now
    FROM students s JOIN deciding d USING (student_id)
    WHERE change_kind = 'upsert'
), graded AS (
    SELECT *, (SELECT grade FROM grade_scale WHERE lo <= was AND was < hi ORDER BY lo DESC, grade LIMIT 1) AS old_grade,
           (SELECT grade FROM grade_scale WHERE lo <= now AND now < hi ORDER BY lo DESC, grade LIMIT 1) AS new_grade
    FROM compared
    WHERE was IS DISTINCT FROM now
)
SELECT subject, old_grade, new_grade, count(*) AS n_students, avg(now::BIGINT - was) AS mean_change
FROM graded
GROUP BY subject, old_grade, new_grade
