-- uses: type_gaps
SELECT *, CAST(row_number() OVER (
           PARTITION BY examid, studentid
           ORDER BY sign(priority) * floor((abs(priority) + 1e-9) * 1e6 + 0.5) DESC NULLS LAST,
               questiontypeid) AS INTEGER) AS position
FROM (
    SELECT g.*, difference * questiontypescore AS differencescore, frequency,
           differencescore * frequency AS priority
    FROM type_gaps g JOIN type_values USING (examid, questiontypeid))
