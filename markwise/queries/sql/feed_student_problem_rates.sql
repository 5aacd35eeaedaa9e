-- uses: student_problem_rates
SELECT md5(concat_ws(':', 'feed_student_problem_rates',
           strlen(examid), examid, strlen(studentid), studentid, strlen(problemid), problemid)) AS id,
       examid, studentid, problemid, studentscore, problemrate * 100 AS scorerate
FROM student_problem_rates
