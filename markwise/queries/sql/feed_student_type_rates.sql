-- uses: student_type_mastery
SELECT md5(concat_ws(':', 'feed_student_type_rates',
           strlen(examid), examid, strlen(studentid), studentid, strlen(questiontypeid), questiontypeid)) AS id,
       examid, studentid, questiontypeid, questiontyperate * 100 AS questiontyperate
FROM student_type_mastery
