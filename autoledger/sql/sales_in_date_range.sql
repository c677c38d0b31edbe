SELECT txn_ref, sale_date, coche_id, total_price
FROM sales
WHERE sale_date BETWEEN DATE '2023-03-01' AND DATE '2023-05-31'
