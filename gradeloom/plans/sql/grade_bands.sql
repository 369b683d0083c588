SELECT student_id, math_score,
       CASE WHEN math_score >= 90 THEN 'A' WHEN math_score >= 80 THEN 'B' WHEN math_score >= 70 THEN 'C'
            WHEN math_score >= 60 THEN 'D' WHEN math_score >= 0 THEN 'F' END AS grade
FROM students
