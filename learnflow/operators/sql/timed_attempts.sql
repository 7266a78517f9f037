-- uses: dated_attempts
SELECT * FROM dated_attempts WHERE answered_at IS NOT NULL
