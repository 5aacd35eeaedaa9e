-- uses: cumulative_point_mastery, syllabus_ancestors
SELECT studentid, syllabusid, node AS pointid, count(*) AS n_points, sum(m.earned) AS earned,
       sum(m.available) AS available, sum(m.earned) / sum(m.available) AS rate
FROM cumulative_point_mastery m JOIN syllabus_ancestors USING (syllabusid, pointid)
GROUP BY studentid, syllabusid, node
