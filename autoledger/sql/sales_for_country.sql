SELECT txn_ref, sale_date, dealer_id, total_price
FROM sales
WHERE country = 'México' AND year(sale_date) = 2022
