SELECT 'fact_sales' AS table_name, 'fk:car_id' AS rule, CAST(txn_ref AS VARCHAR) AS row_key
FROM deduped
WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT coche_id FROM cars)
