SELECT student_id, coalesce(students.school_id, schools.school_id) AS school_id, school_name, district_id,
       CASE WHEN student_id IS NULL THEN 'school_only'
            WHEN schools.school_id IS NULL THEN 'student_only'
            ELSE 'both' END AS match_kind
FROM students FULL JOIN schools ON students.school_id = schools.school_id
