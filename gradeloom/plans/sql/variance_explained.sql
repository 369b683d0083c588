WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), deviations AS (
    SELECT factor, subject, label, score - avg(score) OVER (PARTITION BY factor, subject) AS from_overall,
           score - avg(score) OVER (PARTITION BY factor, subject, label) AS from_group
    FROM (SELECT * REPLACE (school_id::VARCHAR AS school_id) FROM results WHERE score IS NOT NULL)
    UNPIVOT INCLUDE NULLS (label FOR factor IN (school_id, gender, student_group, parent_education, lunch, test_prep))
), sums AS (
    SELECT factor, subject, count(*) AS n, count(DISTINCT [label]) AS k, sum(from_overall ^ 2) AS t,
           sum(from_group ^ 2) AS w
    FROM deviations GROUP BY factor, subject
), factors AS (
    SELECT unnest(['school_id', 'gender', 'student_group', 'parent_education', 'lunch', 'test_prep']) AS factor
)
SELECT factor, subject, coalesce(n, 0) AS n_scored, coalesce(k, 0) AS n_groups, (t - w) / nullif(t, 0) AS eta_squared,
       ((t - w) / nullif(k - 1, 0)) / nullif(w / nullif(n - k, 0), 0) AS f_statistic
FROM (SELECT factor, unnest(['math', 'reading', 'writing']) AS subject FROM factors)
LEFT JOIN sums USING (factor, subject)
