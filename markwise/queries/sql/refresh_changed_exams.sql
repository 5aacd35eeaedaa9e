-- uses: brief_study_plan
SELECT *,
       EXISTS (SELECT 1 FROM scores s WHERE s.examid = p.examid AND uploadedat >= TIMESTAMPTZ '2025-04-01 00:00:00+00')
           AS refreshed
FROM brief_study_plan p
