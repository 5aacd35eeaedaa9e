-- uses: student_point_mastery, topic_values
SELECT examid, topid, topicname, sum(mean) AS meanscore, topicscore,
       CASE WHEN abs(topicscore) > 1e-9 THEN sum(mean) / topicscore END AS topicrate
FROM (
    SELECT examid, pointid, avg(studentpointscore) AS mean
    FROM student_point_mastery GROUP BY ALL)
JOIN point_values USING (examid, pointid) JOIN topic_values USING (examid, topid)
GROUP BY examid, topid, topicname, topicscore
