-- uses: plays
SELECT * FROM plays
