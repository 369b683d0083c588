SELECT student_id, school_id, math_score, reading_score, writing_score
FROM students ANTI JOIN rosters USING (student_id)
