-- uses: exam_context
SELECT examid, syllabusid, toppointname AS topicname, syllabusrate, examtotalscore
FROM exam_context JOIN syllabus_topics USING (syllabusid)
