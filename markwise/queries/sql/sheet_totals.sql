-- uses: checked_sheet_lines
SELECT *, CAST(count(*) OVER (PARTITION BY fileid ORDER BY totalscore DESC) AS INTEGER) AS classrank
FROM (
    SELECT fileid, lineno, fields[1] AS examid, fields[2] AS studentid, nullif(fields[4], '') AS studentname,
           len(answers) AS n_answered, CAST(CAST(coalesce(list_sum(answers), 0) AS VARCHAR) AS DOUBLE) AS totalscore
    FROM (
        SELECT *, [CAST(f AS DECIMAL(38, 15)) FOR f IN fields[5:] IF trim(f, ' ') <> ''] AS answers
        FROM checked_sheet_lines WHERE reason IS NULL AND lineno > 2 AND line <> ''))
