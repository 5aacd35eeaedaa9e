-- uses: student_point_mastery
SELECT studentid, syllabusid, pointid, count(*) AS n_exams, sum(studentpointscore) AS earned,
       sum(pointscore) AS available, earned / available AS rate,
       last(examid ORDER BY examdate NULLS FIRST, examid) AS last_examid,
       last(pointrate ORDER BY examdate NULLS FIRST, examid) AS last_rate
FROM student_point_mastery JOIN exams USING (examid)
WHERE pointscore > 1e-9
GROUP BY studentid, syllabusid, pointid
