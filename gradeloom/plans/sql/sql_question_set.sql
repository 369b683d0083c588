SELECT 'students_by_gender' AS question, gender AS label, count(*)::DOUBLE AS value FROM students GROUP BY gender
UNION ALL
SELECT 'math_by_group', student_group, avg(math_score) FROM students GROUP BY student_group
UNION ALL
SELECT 'reading_by_parent_education', parent_education, avg(reading_score) FROM students GROUP BY parent_education
UNION ALL
SELECT 'writing_by_test_prep', test_prep, avg(writing_score) FROM students GROUP BY test_prep
UNION ALL
SELECT 'perfect_by_lunch', lunch, count(*) FILTER (math_score = 100 AND reading_score = 100 AND writing_score = 100)
FROM students GROUP BY lunch
UNION ALL
SELECT 'students_by_district', district_id::VARCHAR, count(*)
FROM students LEFT JOIN schools USING (school_id) GROUP BY district_id
