SELECT student_group, count(*) FILTER (test_prep = 'completed') AS n_completed,
       count(*) FILTER (test_prep = 'none') AS n_none
FROM students
GROUP BY student_group
