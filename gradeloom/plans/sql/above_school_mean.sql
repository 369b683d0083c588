SELECT student_id, school_id, math_score, avg(math_score) OVER (PARTITION BY school_id) AS school_mean
FROM students
QUALIFY math_score > school_mean
