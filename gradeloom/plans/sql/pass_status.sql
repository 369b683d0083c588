SELECT student_id, math_score >= 60 AS math_pass, reading_score >= 60 AS reading_pass,
       writing_score >= 60 AS writing_pass, math_pass AND reading_pass AND writing_pass AS overall_pass
FROM students
