WITH compared AS (
    SELECT school_id,
        count(*) OVER (PARTITION BY school_id, gender, student_group, parent_education, lunch, test_prep) AS alike
    FROM students
)
SELECT school_id, count(*) AS n_students, count(*) FILTER (alike = 1) AS n_unique,
    count(*) FILTER (alike < 5) AS n_exposed, avg(1 / alike) AS match_rate
FROM compared
GROUP BY school_id
