-- uses: point_tests
SELECT *, row_number() OVER (PARTITION BY studentid, syllabusid, pointid ORDER BY examdate, examid) AS test_no,
       count(*) OVER (PARTITION BY studentid, syllabusid, pointid) AS last_test_no
FROM point_tests WHERE pointrate IS NOT NULL AND examdate IS NOT NULL
