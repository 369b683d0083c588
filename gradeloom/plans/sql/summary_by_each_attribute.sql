WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
)
SELECT attribute, label, subject, count(*) AS n_students, count(score) AS n_scored, avg(score) AS mean_score,
       min(score) AS min_score, max(score) AS max_score
FROM results UNPIVOT INCLUDE NULLS (label FOR attribute IN (gender, student_group, parent_education, lunch, test_prep))
GROUP BY attribute, label, subject
