-- uses: numbered_point_tests
SELECT studentid, syllabusid, pointid, arg_min(examid, test_no) AS first_examid,
       arg_max(examid, test_no) AS last_examid, count(*) AS n_tests, avg(difference) AS mean_difference,
       max(test_no) = max(last_test_no) AS ongoing
FROM (
    SELECT *, test_no - row_number() OVER (PARTITION BY studentid, syllabusid, pointid ORDER BY test_no) AS run
    FROM numbered_point_tests WHERE is_weak)
GROUP BY studentid, syllabusid, pointid, run
HAVING count(*) >= 3
