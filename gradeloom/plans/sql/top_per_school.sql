WITH totals AS (
    SELECT *, math_score::BIGINT + reading_score + writing_score AS total_score FROM students
    WHERE total_score IS NOT NULL
)
SELECT student_id, school_id, total_score, rank() OVER (PARTITION BY school_id ORDER BY total_score DESC) AS place,
       row_number() OVER (PARTITION BY school_id ORDER BY total_score DESC, student_id) AS list_position
FROM totals
QUALIFY place <= 3
