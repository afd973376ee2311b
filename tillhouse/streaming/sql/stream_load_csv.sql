-- uses: load_csv
SELECT * FROM load_csv
