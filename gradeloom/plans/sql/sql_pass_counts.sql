SELECT lunch, count(*) AS n_students FROM students WHERE math_score >= 60 GROUP BY lunch
