-- uses: numbered_point_tests
SELECT syllabusid, pointid, a.is_weak AS advised, count(*) AS n_pairs, count(DISTINCT studentid) AS n_students,
       count(*) FILTER (b.pointrate - a.pointrate > 1e-9) AS n_improved,
       avg(a.pointrate) AS rate_before, avg(b.pointrate) AS rate_after
FROM numbered_point_tests a JOIN numbered_point_tests b USING (studentid, syllabusid, pointid)
WHERE b.test_no = a.test_no + 1
GROUP BY ALL
