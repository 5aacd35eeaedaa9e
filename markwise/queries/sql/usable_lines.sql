SELECT DISTINCT * FROM scores
WHERE examid IS NOT NULL AND studentid IS NOT NULL AND problemnumber IS NOT NULL AND studentscore IS NOT NULL
