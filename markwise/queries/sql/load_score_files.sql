-- uses: upload_lines
SELECT nullif(fields[1], '') AS examid, nullif(fields[2], '') AS studentid, nullif(fields[3], '') AS studentname,
       CASE WHEN regexp_full_match(fields[4], ' *-?[0-9]+(\.[0-9]+)? *') THEN CAST(fields[4] AS DOUBLE) END
           AS totalscore,
       CASE WHEN regexp_full_match(fields[5], ' *-?[0-9]+(\.0+)? *') THEN TRY_CAST(fields[5] AS INTEGER) END
           AS classrank,
       CASE WHEN regexp_full_match(fields[6], ' *-?[0-9]+(\.0+)? *') THEN TRY_CAST(fields[6] AS INTEGER) END
           AS problemnumber,
       CASE WHEN regexp_full_match(fields[7], ' *-?[0-9]+(\.[0-9]+)? *') THEN CAST(fields[7] AS DOUBLE) END
           AS studentscore,
       fileid, lineno, uploadedat
FROM upload_lines WHERE layout = 'long' AND line <> ''
