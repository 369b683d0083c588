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
), well_formed AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS student_id, count(*) OVER (PARTITION BY student_id) AS n_lines,
           lower(nullif(trim(regexp_replace(fields[7], '[\t-\r\x85\pZ]+', ' ', 'g')), '')) AS test_prep,
           TRY_CAST(fields[8] AS INT) AS math, TRY_CAST(fields[9] AS INT) AS reading,
           TRY_CAST(fields[10] AS INT) AS writing
    FROM records SEMI JOIN usable_files USING (file_id)
    WHERE NOT malformed
), valid AS (
    SELECT * FROM well_formed
    WHERE student_id IS NOT NULL AND n_lines = 1
      AND math BETWEEN 0 AND 100 AND reading BETWEEN 0 AND 100 AND writing BETWEEN 0 AND 100
)
SELECT test_prep, subject, count(*) AS n_scored, sum(score)::BIGINT AS sum_score, avg(score) AS mean_score,
       min(score) AS min_score, max(score) AS max_score
FROM valid UNPIVOT (score FOR subject IN (math, reading, writing))
GROUP BY test_prep, subject
