SELECT district_id, count(DISTINCT school_id) AS n_schools, count(*) AS n_scored,
       count(*) FILTER (math_score >= (SELECT lo FROM grade_scale WHERE grade = 'B')) AS n_reached
FROM students JOIN schools USING (school_id)
WHERE math_score IS NOT NULL
GROUP BY district_id
