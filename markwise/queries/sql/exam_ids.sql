-- uses: current_marks
SELECT DISTINCT examid FROM current_marks
