SELECT DISTINCT dealer_id FROM sales
