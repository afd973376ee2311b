-- uses: mart_rows
SELECT hour, count(*) AS purchases FROM mart_rows GROUP BY ALL
