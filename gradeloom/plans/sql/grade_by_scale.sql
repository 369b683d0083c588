WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
)
SELECT student_id, subject, score,
       (SELECT grade FROM grade_scale WHERE lo <= score AND score < hi ORDER BY lo DESC, grade LIMIT 1) AS grade
FROM results
