SELECT DATE '1970-01-01' + CAST(floor(epoch_us(uploadedat) / 86400e6) AS INTEGER) AS upload_day,
       coalesce(schoolid, 'unknown') AS schoolid, count(DISTINCT fileid) AS n_files, count(*) AS n_lines,
       count(*) FILTER (examid IS NULL OR studentid IS NULL OR problemnumber IS NULL OR studentscore IS NULL)
           AS n_unusable
FROM (SELECT DISTINCT * FROM scores) LEFT JOIN (SELECT DISTINCT * FROM students) USING (studentid)
GROUP BY ALL
