-- uses: student_point_mastery, band_members
SELECT examid, studentid, pointid, n_students, pointrate AS rate, baseline,
       floor((baseline - rate + 1e-9) * 100 + 0.5) / 100 AS difference
FROM student_point_mastery
JOIN (SELECT examid, studentid, totalscore AS anchor FROM class_roster) USING (examid, studentid)
JOIN (
    SELECT examid, anchor, pointid, count(*) AS n_students,
           CASE WHEN count(*) = 1 THEN anchor / 150 ELSE avg(pointrate) END AS baseline
    FROM student_point_mastery JOIN band_members USING (examid, studentid)
    GROUP BY examid, anchor, pointid) USING (examid, anchor, pointid)
WHERE difference >= 0.04e0
