-- uses: feed_knowledge_map
SELECT md5(concat_ws(':', 'feed_knowledge_map_parents',
           strlen(examid), examid, strlen(studentid), studentid, strlen(pointid), pointid)) AS id,
       examid, studentid, pointid, CAST(trunc((rate + sign(rate) * 1e-9) * 100) AS INTEGER) AS rate_pct,
       parentid, topid
FROM (
    SELECT examid, studentid, parentid AS pointid, CASE WHEN abs(available) > 1e-9 THEN earned / available END AS rate
    FROM (SELECT DISTINCT examid, studentid, parentid FROM feed_knowledge_map)
    JOIN (
        SELECT examid, studentid, parentid, sum(studentpointscore) AS earned
        FROM student_point_mastery JOIN point_values USING (examid, pointid)
        GROUP BY ALL) USING (examid, studentid, parentid)
    JOIN (
        SELECT examid, parentid, sum(pointscore) AS available
        FROM point_values GROUP BY ALL) USING (examid, parentid))
JOIN exams USING (examid) JOIN syllabus_points USING (syllabusid, pointid)
