-- uses: point_gaps
SELECT studentid, syllabusid, pointid, examid, examdate, pointrate, difference,
       difference IS NOT NULL AS is_weak
FROM student_point_mastery JOIN exams USING (examid) LEFT JOIN point_gaps USING (examid, studentid, pointid)
