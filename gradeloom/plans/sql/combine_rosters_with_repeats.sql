WITH tutoring AS (SELECT student_id FROM rosters WHERE roster_name = 'tutoring'),
     summer AS (SELECT student_id FROM rosters WHERE roster_name = 'summer school')
SELECT 'either' AS combination, student_id FROM (FROM tutoring UNION ALL FROM summer)
UNION ALL
SELECT 'both', student_id FROM (FROM tutoring INTERSECT ALL FROM summer)
UNION ALL
SELECT 'tutoring_only', student_id FROM (FROM tutoring EXCEPT ALL FROM summer)
