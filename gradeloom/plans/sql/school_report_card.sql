WITH totals AS (SELECT *, math_score::BIGINT + reading_score + writing_score AS total FROM students)
SELECT school_id, school_name, district_id, count(student_id) AS n_students, count(total) AS n_complete,
       avg(math_score) AS mean_math, avg(reading_score) AS mean_reading, avg(writing_score) AS mean_writing,
       median(total) AS median_total,
       count(total) FILTER (least(math_score, reading_score, writing_score) >= 60) / nullif(n_complete, 0) AS pass_rate,
       first(student_id ORDER BY total DESC, student_id) FILTER (total IS NOT NULL) AS top_student_id
FROM schools LEFT JOIN totals USING (school_id)
GROUP BY school_id, school_name, district_id
