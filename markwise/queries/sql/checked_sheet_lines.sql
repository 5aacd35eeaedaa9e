-- uses: upload_lines
-- The lines of the wide sheets, with their sheet's problem names and any reason to reject them.
SELECT l.*, h.names,
       CASE WHEN NOT h.is_valid THEN 'bad_header'
            WHEN l.lineno = 2 AND l.fields[1] <> '' AND l.fields[2] <> '' THEN 'student_in_header'
            WHEN l.lineno <= 2 OR l.line = '' THEN NULL
            WHEN len(l.fields) > 4 + len(h.names) THEN 'surplus_fields'
            WHEN l.fields[1] = '' OR coalesce(l.fields[2], '') = '' THEN 'missing_id'
            WHEN len(list_filter(l.fields[5:], lambda f: NOT regexp_full_match(f, ' *(-?[0-9]+(\.[0-9]+)?)? *'))) > 0
                THEN 'bad_mark' END AS reason
FROM upload_lines l
JOIN (
    SELECT fileid, fields[5:] AS names,
           len(names) > 0
               AND len(list_filter(names, lambda n: NOT regexp_full_match(n, '[0-9]{1,9}'))) = 0
               AND list_unique(list_transform(names, lambda n: TRY_CAST(n AS INTEGER))) = len(names) AS is_valid
    FROM upload_lines WHERE layout = 'wide' AND lineno = 1) h USING (fileid)
WHERE h.is_valid OR l.lineno = 1
