-- uses: sheet_totals
SELECT *, CAST(count(*) OVER (PARTITION BY examid, schoolid, classesid ORDER BY totalscore DESC) AS INTEGER)
           AS classrank
FROM (
    SELECT examid, coalesce(schoolid, 'unknown') AS schoolid, coalesce(classesid, 'unknown') AS classesid,
           studentid, studentname, n_answered, totalscore
    FROM sheet_totals JOIN upload_files USING (fileid) LEFT JOIN students USING (studentid)
    QUALIFY row_number() OVER (
        PARTITION BY examid, studentid ORDER BY uploadedat DESC, fileid DESC, lineno DESC) = 1)
