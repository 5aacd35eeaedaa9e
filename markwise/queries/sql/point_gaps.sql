-- uses: point_band_baselines
SELECT examid, schoolid, classesid, studentid, studentname, totalscore, pointid, pointname,
       pointrate AS rate, baseline, floor((baseline - rate + 1e-9) * 100 + 0.5) / 100 AS difference
FROM student_point_mastery
JOIN (SELECT examid, studentid, totalscore, totalscore AS anchor FROM class_roster) USING (examid, studentid)
JOIN point_band_baselines USING (examid, schoolid, classesid, anchor, pointid)
WHERE difference >= 0.04e0
