-- uses: wide_rows AS mart_rows, load_mart
SELECT * FROM load_mart
