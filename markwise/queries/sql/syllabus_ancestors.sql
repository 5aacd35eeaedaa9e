-- Each node with itself and every node above it, one step at a time.
WITH RECURSIVE climb AS (
    SELECT syllabusid, pointid, pointid AS node, parentid, [pointid] AS passed FROM syllabus_points
    UNION ALL
    SELECT c.syllabusid, c.pointid, s.pointid, s.parentid, list_append(passed, s.pointid)
    FROM climb c JOIN syllabus_points s ON s.syllabusid = c.syllabusid AND s.pointid = c.parentid
    WHERE NOT list_contains(passed, s.pointid))
SELECT * FROM climb
