WITH split AS (
    SELECT file_id, line_no, line_text,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){10}') AS has_ten_fields,
           [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM result_lines
), usable_files AS (
    SELECT file_id FROM split
    WHERE line_no = 1 AND has_ten_fields
      AND [trim(regexp_replace(lower(field), '[^\pL\pN]+', '_', 'g'), '_') FOR field IN fields] = [
          'student_id', 'school_id', 'gender', 'student_group', 'parent_education', 'lunch', 'test_prep',
          'math_score', 'reading_score', 'writing_score']
), records AS (
    SELECT file_id, line_no, fields,
           NOT has_ten_fields OR len([i FOR i IN [1, 2, 8, 9, 10] IF fields[i] IS NOT NULL AND (
               NOT regexp_full_match(fields[i], '-?[0-9]+')
               OR if(i <= 2, TRY_CAST(fields[i] AS BIGINT), TRY_CAST(fields[i] AS INT)) IS NULL)]) > 0 AS malformed
    FROM split
    WHERE line_no > 1 AND line_text <> ''
), kept AS (
    SELECT file_id, line_no, malformed, CASE WHEN NOT malformed THEN fields END AS f
    FROM records SEMI JOIN usable_files USING (file_id)
)
SELECT file_id, line_no, malformed, f[1]::BIGINT AS student_id, f[2]::BIGINT AS school_id, f[3] AS gender,
       f[4] AS student_group, f[5] AS parent_education, f[6] AS lunch, f[7] AS test_prep,
       f[8]::INT AS math_score, f[9]::INT AS reading_score, f[10]::INT AS writing_score
FROM kept
