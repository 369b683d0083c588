WITH totals AS (
    SELECT *, math_score::BIGINT + reading_score + writing_score AS total_score FROM students
    WHERE total_score IS NOT NULL
)
SELECT student_id, total_score, rank() OVER (ORDER BY total_score) AS place
FROM totals
QUALIFY place <= 10
