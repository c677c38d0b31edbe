SELECT txn_ref, row_number() OVER (ORDER BY sale_date, txn_ref) AS sale_id FROM sales
