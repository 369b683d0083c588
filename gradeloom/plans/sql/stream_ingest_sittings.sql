SELECT DISTINCT sitting_id, student_id, subject, score, (taken_at AT TIME ZONE 'UTC')::DATE AS exam_day,
       CASE WHEN student_id IS NULL THEN 'missing_student'
            WHEN score IS NULL THEN 'missing_score'
            WHEN score NOT BETWEEN 0 AND 100 THEN 'out_of_range'
            ELSE 'accepted' END AS status
FROM sittings
