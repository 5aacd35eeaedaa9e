-- uses: current_marks, convert_mark_sheets, rejected_sheet_lines, load_score_files
WITH long_lines AS (
    SELECT *, examid IS NULL OR studentid IS NULL OR problemnumber IS NULL OR studentscore IS NULL AS is_unusable
    FROM load_score_files),
incoming AS (
    SELECT *, row_number() OVER (
        PARTITION BY examid, studentid, problemnumber ORDER BY uploadedat DESC, fileid DESC, lineno DESC) AS place
    FROM (SELECT c.*, uploadedat FROM convert_mark_sheets c JOIN upload_files USING (fileid)
        UNION ALL BY NAME SELECT * FROM long_lines WHERE NOT is_unusable)),
events AS (
    SELECT fileid, CASE WHEN place > 1 OR i.uploadedat < m.uploadedat THEN 'outdated'
        WHEN m.studentscore IS NULL THEN 'inserted' WHEN m.studentscore = i.studentscore THEN 'confirmed'
        ELSE 'corrected' END AS event
    FROM incoming i LEFT JOIN current_marks m USING (examid, studentid, problemnumber)
    UNION ALL SELECT fileid, 'rejected' FROM long_lines WHERE is_unusable
    UNION ALL SELECT fileid, if(lineno > 2, 'rejected', reason) FROM rejected_sheet_lines)
SELECT fileid, originalname,
    CASE WHEN coalesce(csvtext, '') = '' THEN 'empty' WHEN coalesce(layout, '') NOT IN ('wide', 'long') THEN 'unknown_layout'
        WHEN bool_or(event = 'bad_header') THEN 'bad_header' ELSE 'read' END AS status,
    count(*) FILTER (event = 'rejected') AS n_rejected,
    count(*) FILTER (event IN ('inserted', 'corrected', 'confirmed', 'outdated')) AS n_marks,
    count(*) FILTER (event = 'inserted') AS n_inserted, count(*) FILTER (event = 'corrected') AS n_corrected,
    count(*) FILTER (event = 'confirmed') AS n_confirmed, count(*) FILTER (event = 'outdated') AS n_outdated
FROM upload_files LEFT JOIN events USING (fileid) GROUP BY fileid, originalname, layout, csvtext
