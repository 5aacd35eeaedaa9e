-- uses: current_marks, load_score_files
SELECT examid, studentid,
       if(action = 'kept', s.studentname, i.studentname) AS studentname,
       if(action = 'kept', s.totalscore, i.totalscore) AS totalscore,
       if(action = 'kept', s.classrank, i.classrank) AS classrank,
       problemnumber,
       if(action = 'kept', s.studentscore, i.studentscore) AS studentscore,
       if(action = 'kept', s.uploadedat, i.uploadedat) AS uploadedat,
       action
FROM (
    SELECT examid, studentid, problemnumber, s, i,
           CASE WHEN s.uploadedat IS NULL THEN 'inserted'
                WHEN i.uploadedat >= s.uploadedat THEN 'updated' ELSE 'kept' END AS action
    FROM current_marks s
    FULL JOIN (
        SELECT * FROM load_score_files
        WHERE examid IS NOT NULL AND studentid IS NOT NULL AND problemnumber IS NOT NULL
            AND studentscore IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY examid, studentid, problemnumber ORDER BY uploadedat DESC, fileid DESC, lineno DESC) = 1
    ) i USING (examid, studentid, problemnumber))
