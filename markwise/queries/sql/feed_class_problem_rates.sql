-- uses: student_problem_rates
SELECT md5(concat_ws(':', 'feed_class_problem_rates',
           strlen(classesid), classesid, strlen(problemid), problemid)) AS id,
       classesid, problemid, sign(mean) * floor((abs(mean) + 1e-9) * 100 + 0.5) AS studentscorerate_avg
FROM (SELECT classesid, problemid, avg(problemrate) AS mean FROM student_problem_rates GROUP BY ALL)
