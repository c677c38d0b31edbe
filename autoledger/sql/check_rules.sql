SELECT 'fact_sales' AS table_name, rule, CAST(txn_ref AS VARCHAR) AS row_key
FROM (
    SELECT txn_ref, 'quantity_positive' AS rule FROM deduped WHERE quantity <= 0
    UNION ALL SELECT txn_ref, 'unit_price_positive' FROM deduped WHERE unit_price <= 0
    UNION ALL SELECT txn_ref, 'total_price_positive' FROM deduped WHERE total_price <= 0
    UNION ALL SELECT txn_ref, 'payment_method' FROM deduped WHERE payment_method NOT IN ('Cash', 'Financing', 'Leasing')
)
