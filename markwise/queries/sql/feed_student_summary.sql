-- uses: class_roster
SELECT md5(concat_ws(':', 'feed_student_summary',
           strlen(studentid), studentid, strlen(examid), examid)) AS id,
       studentid, examid, totalscore, classrank, classrank AS secondary_rank
FROM class_roster
