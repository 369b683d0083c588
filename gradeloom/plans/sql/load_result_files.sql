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
), files AS (
    SELECT file_id, count(line_no) AS n_records, min(line_no) FILTER (malformed) AS first_malformed,
           CASE WHEN file_id NOT IN (SELECT file_id FROM usable_files) THEN 'bad_header'
                WHEN first_malformed IS NOT NULL THEN 'malformed'
                ELSE 'loaded' END AS status
    FROM (SELECT DISTINCT file_id FROM result_lines) LEFT JOIN records USING (file_id)
    GROUP BY file_id
)
SELECT file_id, status, n_records, CASE WHEN status = 'malformed' THEN first_malformed END AS first_bad_line,
       if(status = 'loaded', n_records, 0) AS n_loaded
FROM files
