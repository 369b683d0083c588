SELECT student_id, student_group, parent_education, math_score
FROM students
WHERE math_score BETWEEN 80 AND 100
  AND student_group IN ('group A', 'group B')
  AND (parent_education IS NULL OR ends_with(parent_education, 'school'))
