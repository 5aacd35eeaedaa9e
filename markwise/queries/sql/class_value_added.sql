-- uses: class_roster, student_progress
WITH priors AS (
    SELECT a.examid, a.studentid, a.rate, avg(b.rate) AS prior
    FROM student_progress a JOIN student_progress b ON a.studentid = b.studentid AND b.examdate < a.examdate
    GROUP BY ALL),
expectations AS (
    SELECT *, if(var_pop(prior) OVER exam < 1e-9, avg(rate) OVER exam,
        regr_intercept(rate, prior) OVER exam + regr_slope(rate, prior) OVER exam * prior) AS expectation
    FROM priors JOIN class_roster USING (examid, studentid)
    WINDOW exam AS (PARTITION BY examid) QUALIFY count(DISTINCT (schoolid, classesid)) OVER exam > 1)
SELECT examid, schoolid, classesid, count(*) AS n_students, avg(prior) AS mean_prior, avg(rate) AS mean_rate,
    avg(expectation) AS expected_rate, mean_rate - expected_rate AS value_added
FROM expectations GROUP BY examid, schoolid, classesid
