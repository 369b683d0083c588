SELECT grouping(gender, student_group, parent_education, lunch, test_prep)::INT AS level_id,
       gender, student_group, parent_education, lunch, test_prep, count(*) AS n_students,
       avg(math_score) AS mean_math, avg(reading_score) AS mean_reading, avg(writing_score) AS mean_writing
FROM students
GROUP BY CUBE (gender, student_group, parent_education, lunch, test_prep)
