-- uses: usable_lines
SELECT examid, studentid, problemnumber, CAST(row_number() OVER changes AS INTEGER) AS change_no, old_score,
       studentscore AS new_score, fileid, uploadedat, lead(uploadedat) OVER changes AS valid_until
FROM (
    SELECT *, lag(studentscore) OVER (
               PARTITION BY examid, studentid, problemnumber ORDER BY uploadedat, fileid, lineno) AS old_score
    FROM usable_lines)
WHERE old_score <> studentscore
WINDOW changes AS (PARTITION BY examid, studentid, problemnumber ORDER BY uploadedat, fileid, lineno)
