-- The added facts, without their generated ids and keys.
-- uses: loadable_sales
SELECT * EXCLUDE (natural_ids) REPLACE (strftime(date, '%Y%m%d')::INT AS date) FROM loadable_sales
