-- uses: student_problem_rates
SELECT md5(concat_ws(':', 'feed_exam_problem_rates',
           strlen(examid), examid, strlen(problemid), problemid)) AS id,
       examid, problemid, sign(mean) * floor((abs(mean) + 1e-9) * 100 + 0.5) AS scorerate
FROM (SELECT examid, problemid, avg(problemrate) AS mean FROM student_problem_rates GROUP BY ALL)
