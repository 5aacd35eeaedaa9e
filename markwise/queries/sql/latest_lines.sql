-- uses: usable_lines
SELECT l.*, coalesce(schoolid, 'unknown') AS schoolid, coalesce(classesid, 'unknown') AS classesid
FROM usable_lines l LEFT JOIN students USING (studentid)
QUALIFY row_number() OVER (
    PARTITION BY examid, studentid, problemnumber ORDER BY uploadedat DESC, fileid DESC, lineno DESC) = 1
