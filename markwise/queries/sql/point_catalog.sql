-- uses: point_weights
SELECT DISTINCT examid, pointid, pointname, parentid, topid, classhour,
       CASE frequency WHEN 2 THEN 10 WHEN 3 THEN 50 WHEN 4 THEN 250 ELSE frequency END AS frequency
FROM point_weights JOIN exams USING (examid) JOIN syllabus_points USING (syllabusid, pointid)
