SELECT student_id, school_id, math_score, rank() OVER by_score AS place, dense_rank() OVER by_score AS dense_place,
       row_number() OVER (PARTITION BY school_id ORDER BY math_score DESC, student_id) AS list_position
FROM students
WHERE math_score IS NOT NULL
WINDOW by_score AS (PARTITION BY school_id ORDER BY math_score DESC)
