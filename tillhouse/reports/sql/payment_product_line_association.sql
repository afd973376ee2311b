-- uses: mart_rows
WITH sales AS (
    SELECT payment, product_line FROM mart_rows WHERE payment IS NOT NULL AND product_line IS NOT NULL
), payments AS (
    SELECT payment, count(*) AS size FROM sales GROUP BY ALL
), lines AS (
    SELECT product_line, count(*) AS size FROM sales GROUP BY ALL
), cells AS (
    SELECT p.payment, l.product_line,
           (SELECT count(*) FROM sales s WHERE s.payment = p.payment AND s.product_line = l.product_line) AS purchases,
           p.size * l.size / (SELECT count(*) FROM sales) AS expected
    FROM payments p, lines l
)
SELECT *, purchases / expected AS lift, (purchases - expected) ** 2 / expected AS chi_square FROM cells
