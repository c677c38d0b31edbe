SELECT DISTINCT salesperson_id FROM sales
