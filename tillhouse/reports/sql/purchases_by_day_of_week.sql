-- uses: mart_rows
SELECT day_of_week, day_name, count(*) AS purchases FROM mart_rows GROUP BY ALL
