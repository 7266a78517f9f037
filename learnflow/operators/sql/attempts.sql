-- uses: checked_exercises
SELECT * FROM checked_exercises WHERE reason IS NULL
