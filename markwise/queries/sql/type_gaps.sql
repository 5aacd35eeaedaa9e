-- uses: type_band_baselines
SELECT examid, schoolid, classesid, studentid, studentname, totalscore, questiontypeid, questiontypename,
       questiontyperate AS rate, baseline, floor((baseline - rate + 1e-9) * 100 + 0.5) / 100 AS difference
FROM student_type_mastery
JOIN (SELECT examid, studentid, totalscore, totalscore AS anchor FROM class_roster) USING (examid, studentid)
JOIN type_band_baselines USING (examid, schoolid, classesid, anchor, questiontypeid)
WHERE baseline - rate > 1e-9
