WITH checked AS (
    SELECT *, [
        CASE WHEN student_id IS NULL THEN 'missing_key' END,
        CASE WHEN count(student_id) OVER (PARTITION BY student_id) > 1 THEN 'duplicate_key' END,
        CASE WHEN math_score IS NULL OR reading_score IS NULL OR writing_score IS NULL THEN 'missing_score' END,
        CASE WHEN least(math_score, reading_score, writing_score) < 0
               OR greatest(math_score, reading_score, writing_score) > 100 THEN 'out_of_range' END
    ] AS findings
    FROM submissions
)
SELECT student_id, school_id, math_score, reading_score, writing_score,
       [finding FOR finding IN findings IF finding IS NOT NULL] AS reasons
FROM checked
WHERE len(reasons) > 0
