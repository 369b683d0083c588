SELECT grouping(lunch, parent_education)::INT AS level_id, lunch, parent_education, count(*) AS n_students,
       count(math_score) AS n_scored, avg(math_score) AS mean_score
FROM students
GROUP BY ROLLUP (lunch, parent_education)
