-- uses: sheet_totals
SELECT fileid, lineno, examid, studentid, studentname, totalscore, classrank,
       TRY_CAST(name AS INTEGER) AS problemnumber, TRY_CAST(mark AS DOUBLE) AS studentscore
FROM sheet_totals
JOIN (SELECT fileid, lineno, unnest(names) AS name, unnest(fields[5:]) AS mark FROM checked_sheet_lines)
    USING (fileid, lineno)
WHERE trim(mark, ' ') <> ''
