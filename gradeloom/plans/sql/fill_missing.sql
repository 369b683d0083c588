SELECT student_id, school_id, coalesce(math_score, avg(math_score) OVER (PARTITION BY school_id)) AS filled_score,
       math_score IS NULL AND filled_score IS NOT NULL AS was_filled
FROM students
