SELECT student_id, math_score::BIGINT + reading_score + writing_score AS total_score,
       total_score / 3 AS mean_score, (total_score + math_score) / 4 AS weighted_score
FROM students
