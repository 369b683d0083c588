WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
)
SELECT student_id, CASE WHEN score IS NOT NULL THEN subject END AS best_subject, score AS best_score
FROM results
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY score DESC NULLS LAST, subject) = 1
