SELECT student_id, school_id, math_score, percent_rank() OVER by_score AS relative_standing,
       cume_dist() OVER by_score AS share_at_or_below,
       (ntile(4) OVER (PARTITION BY school_id ORDER BY math_score, student_id))::INT AS quartile
FROM students
WHERE math_score IS NOT NULL
WINDOW by_score AS (PARTITION BY school_id ORDER BY math_score)
