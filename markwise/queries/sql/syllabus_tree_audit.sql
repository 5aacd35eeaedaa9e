-- uses: syllabus_ancestors
SELECT syllabusid, pointid, CASE WHEN a.parentid IS NULL THEN node END AS rootid,
       CAST(CASE WHEN a.parentid IS NULL THEN len(passed) - 1 END AS INTEGER) AS depth,
       CASE WHEN list_contains(passed, a.parentid) THEN 'cycle'
            WHEN a.parentid IS NOT NULL THEN 'orphan'
            WHEN topid = rootid OR (depth = 0 AND topid IS NULL) THEN 'ok' ELSE 'wrong_topic' END AS status
FROM syllabus_ancestors a JOIN syllabus_points USING (syllabusid, pointid)
QUALIFY row_number() OVER (PARTITION BY syllabusid, pointid ORDER BY len(passed) DESC) = 1
