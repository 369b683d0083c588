SELECT parent_education, count(*) AS n_students, count(*) / (SELECT count(*) FROM students) AS share
FROM students
GROUP BY parent_education
