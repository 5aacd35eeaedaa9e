-- uses: point_tests
SELECT syllabusid, a.pointid AS point_a, b.pointid AS point_b, count(*) AS n_tested,
       count(*) FILTER (a.is_weak) AS n_weak_a, count(*) FILTER (b.is_weak) AS n_weak_b,
       count(*) FILTER (a.is_weak AND b.is_weak) AS n_weak_both,
       n_weak_both * n_tested / (n_weak_a * n_weak_b) AS lift
FROM point_tests a JOIN point_tests b USING (syllabusid, examid, studentid)
WHERE a.pointid < b.pointid
GROUP BY syllabusid, point_a, point_b
HAVING n_weak_both > 0
