SELECT student_id, school_id, math_score,
       CASE WHEN min(math_score) OVER school < max(math_score) OVER school
            THEN (math_score - avg(math_score) OVER school) / stddev_samp(math_score) OVER school END AS z_score
FROM students
WHERE math_score IS NOT NULL
WINDOW school AS (PARTITION BY school_id)
