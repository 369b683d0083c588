WITH math AS (SELECT student_id FROM students WHERE math_score >= 90),
     reading AS (SELECT student_id FROM students WHERE reading_score >= 90)
SELECT 'either' AS combination, student_id FROM (FROM math UNION FROM reading)
UNION ALL
SELECT 'both', student_id FROM (FROM math INTERSECT FROM reading)
UNION ALL
SELECT 'math_only', student_id FROM (FROM math EXCEPT FROM reading)
