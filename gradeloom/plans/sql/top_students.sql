WITH totals AS (
    SELECT *, math_score::BIGINT + reading_score + writing_score AS total_score FROM students
    WHERE total_score IS NOT NULL
)
SELECT student_id, total_score, row_number() OVER (ORDER BY total_score DESC, student_id) AS list_position
FROM totals
QUALIFY list_position <= 10
