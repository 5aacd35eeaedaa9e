-- uses: checked_sheet_lines
SELECT fileid, originalname, lineno, reason, nullif(line, '') AS line
FROM checked_sheet_lines WHERE reason IS NOT NULL
