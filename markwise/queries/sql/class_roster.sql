-- uses: latest_lines
SELECT examid, schoolid, classesid, studentid, studentname, totalscore, classrank
FROM latest_lines
QUALIFY row_number() OVER (
    PARTITION BY examid, studentid ORDER BY uploadedat DESC, fileid DESC, lineno DESC) = 1
