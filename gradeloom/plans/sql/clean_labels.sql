SELECT student_id,
       lower(nullif(trim(regexp_replace(gender, '[\t-\r\x85\pZ]+', ' ', 'g')), '')) AS gender,
       lower(nullif(trim(regexp_replace(student_group, '[\t-\r\x85\pZ]+', ' ', 'g')), '')) AS student_group,
       lower(nullif(trim(regexp_replace(parent_education, '[\t-\r\x85\pZ]+', ' ', 'g')), '')) AS parent_education,
       lower(nullif(trim(regexp_replace(lunch, '[\t-\r\x85\pZ]+', ' ', 'g')), '')) AS lunch,
       lower(nullif(trim(regexp_replace(test_prep, '[\t-\r\x85\pZ]+', ' ', 'g')), '')) AS test_prep
FROM submissions
