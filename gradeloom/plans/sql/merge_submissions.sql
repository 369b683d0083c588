WITH cleaned AS (
    SELECT DISTINCT student_id, school_id,
           lower(nullif(trim(regexp_replace(gender, '[\t-\r\x85\pZ]+', ' ', 'g')), '')) AS gender,
           nullif(trim(regexp_replace(student_group, '[\t-\r\x85\pZ]+', ' ', 'g')), '') AS student_group,
           lower(nullif(trim(regexp_replace(parent_education, '[\t-\r\x85\pZ]+', ' ', 'g')), '')) AS parent_education,
           lower(nullif(trim(regexp_replace(lunch, '[\t-\r\x85\pZ]+', ' ', 'g')), '')) AS lunch,
           lower(nullif(trim(regexp_replace(test_prep, '[\t-\r\x85\pZ]+', ' ', 'g')), '')) AS test_prep,
           math_score, reading_score, writing_score
    FROM submissions
), accepted AS (
    SELECT * FROM cleaned
    QUALIFY count(student_id) OVER (PARTITION BY student_id) = 1
        AND least(math_score, reading_score, writing_score, 0) >= 0
        AND greatest(math_score, reading_score, writing_score, 100) <= 100
)
SELECT *, if(student_id IN (SELECT student_id FROM students), 'updated', 'inserted') AS outcome
FROM (FROM accepted EXCEPT FROM students)
UNION ALL
SELECT *, 'unchanged' FROM (FROM accepted INTERSECT FROM students)
UNION ALL
SELECT *, 'unchanged' FROM students ANTI JOIN accepted USING (student_id)
