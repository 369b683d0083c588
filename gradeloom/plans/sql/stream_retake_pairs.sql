WITH once AS (SELECT DISTINCT * FROM sittings)
SELECT failed.sitting_id AS failed_sitting_id, retake.sitting_id AS retake_sitting_id, student_id, subject,
       retake.score::BIGINT - failed.score AS gain
FROM once failed JOIN once retake USING (student_id, subject)
WHERE failed.score < 60 AND retake.score >= 60
  AND retake.taken_at > failed.taken_at AND retake.taken_at <= failed.taken_at + INTERVAL 720 HOUR
