SELECT DISTINCT customer_id FROM sales
