-- uses: student_point_mastery
SELECT md5(concat_ws(':', 'feed_student_point_rates',
           strlen(examid), examid, strlen(studentid), studentid, strlen(pointid), pointid)) AS id,
       examid, studentid, pointid, pointrate * 100 AS pointrate
FROM student_point_mastery
