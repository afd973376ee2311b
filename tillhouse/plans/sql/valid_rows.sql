-- uses: judged_rows
SELECT * FROM judged_rows WHERE sql_state IS NULL
