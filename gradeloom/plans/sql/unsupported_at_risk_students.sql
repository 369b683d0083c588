WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), supported AS (SELECT student_id FROM rosters WHERE roster_name IN ('tutoring', 'summer school'))
SELECT student_id, school_id, count(*)::INT AS n_failed, sum(60 - score::BIGINT)::BIGINT AS shortfall,
       row_number() OVER (PARTITION BY school_id ORDER BY shortfall DESC, student_id) AS priority
FROM results ANTI JOIN supported USING (student_id)
WHERE score < 60
GROUP BY student_id, school_id
HAVING n_failed >= 2
