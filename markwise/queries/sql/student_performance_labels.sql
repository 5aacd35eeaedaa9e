-- uses: problem_difficulty
SELECT examid, schoolid, classesid, studentid,
       easy_score, (easy_expected - easy_score) / nullif(easy_available, 0) AS easy_shortfall,
       other_score, (other_expected - other_score) / nullif(other_available, 0) AS other_shortfall,
       CASE WHEN other_shortfall - 0.1 > 1e-9 THEN 'limited ability'
            WHEN easy_shortfall - 0.1 > 1e-9 THEN 'underperformed' ELSE 'on track' END AS label
FROM (
    SELECT examid, schoolid, classesid, studentid, sum(problemtag * studentscore) AS easy_score,
           sum((1 - problemtag) * studentscore) AS other_score
    FROM student_problem_rates JOIN problem_difficulty USING (examid, schoolid, classesid, problemid)
    GROUP BY ALL)
JOIN (
    SELECT examid, schoolid, classesid,
           sum(problemscore) FILTER (problemtag = 1) AS easy_available,
           sum(problemscore * studentscorerate_avg) FILTER (problemtag = 1) AS easy_expected,
           sum(problemscore) FILTER (problemtag = 0) AS other_available,
           sum(problemscore * studentscorerate_avg) FILTER (problemtag = 0) AS other_expected
    FROM problem_difficulty GROUP BY ALL) USING (examid, schoolid, classesid)
