WITH totals AS (
    SELECT *, math_score::BIGINT + reading_score + writing_score AS total_score FROM students
    WHERE total_score IS NOT NULL
)
SELECT student_id, total_score, rank() OVER by_total AS place, dense_rank() OVER by_total AS dense_place,
       row_number() OVER in_full AS list_position, (ntile(10) OVER in_full)::INT AS decile
FROM totals
WINDOW by_total AS (ORDER BY total_score DESC), in_full AS (ORDER BY total_score DESC, student_id)
