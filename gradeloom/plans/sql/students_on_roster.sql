SELECT student_id, school_id, math_score, reading_score, writing_score
FROM students
WHERE student_id IN (SELECT student_id FROM rosters WHERE roster_name = 'tutoring')
