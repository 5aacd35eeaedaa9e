-- uses: student_topic_mastery
SELECT CASE grouping(schoolid, classesid) WHEN 0 THEN 'class' WHEN 1 THEN 'school' ELSE 'exam' END AS level,
       examid, schoolid, classesid, topid, count(*) AS n_students, avg(topicrate) AS mean_rate,
       median(topicrate) AS median_rate
FROM student_topic_mastery WHERE topicrate IS NOT NULL
GROUP BY examid, topid, ROLLUP (schoolid, classesid)
