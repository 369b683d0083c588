SELECT student_id, math_score, avg(math_score) OVER () AS overall_mean
FROM students
QUALIFY math_score > overall_mean
