-- Every line of every upload, with its unquoted fields.
SELECT *,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
FROM (
    SELECT fileid, layout, originalname, uploadedat,
           CAST(generate_subscripts(lines, 1) AS INTEGER) AS lineno, unnest(lines) AS line
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(coalesce(csvtext, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM upload_files))
