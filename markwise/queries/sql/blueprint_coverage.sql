-- uses: syllabus_blueprint, topic_values
SELECT examid, topicname,
       CASE WHEN planned AND tested THEN 'tested' WHEN planned THEN 'untested' ELSE 'not_in_blueprint' END
           AS status,
       syllabusrate, syllabusrate * examtotalscore AS blueprint_marks, topicscore,
       topicscore / nullif(examtotalscore, 0) AS paper_share
FROM (
    SELECT examid, topicname, sum(syllabusrate) AS syllabusrate, true AS planned
    FROM syllabus_blueprint GROUP BY ALL)
FULL JOIN (
    SELECT examid, topicname, sum(topicscore) AS topicscore, true AS tested
    FROM topic_values GROUP BY ALL) USING (examid, topicname)
JOIN exam_context USING (examid)
WHERE topicname IS NOT NULL
