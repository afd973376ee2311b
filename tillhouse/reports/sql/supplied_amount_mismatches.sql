-- uses: valid_rows
WITH amounts AS (
    SELECT invoice_id, unnest(['cogs', 'tax', 'total', 'gross_income']) AS column_name,
           unnest([cogs, tax, total, gross_income]) AS given, unnest([cost, levy, cost + levy, levy]) AS derived
    FROM (SELECT *, unit_price * quantity AS cost, cost / 100 * 5 AS levy FROM valid_rows)
)
SELECT invoice_id, column_name, if(isfinite(given), given, NULL) AS supplied,
       if(isfinite(derived), derived, NULL) AS recomputed
FROM amounts
WHERE NOT isfinite(given) OR NOT isfinite(derived) OR round(abs(given - derived), 4) > 0.01
