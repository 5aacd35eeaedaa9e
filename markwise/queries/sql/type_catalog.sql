-- uses: type_weights
SELECT DISTINCT examid, questiontypeid, questiontypename, parentid, topid,
       CASE frequency WHEN 2 THEN 10 WHEN 3 THEN 50 WHEN 4 THEN 250 ELSE frequency END AS frequency
FROM type_weights JOIN question_types USING (questiontypeid)
