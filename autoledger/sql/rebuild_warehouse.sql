SELECT 'dim_marca' AS tabla, (SELECT count(DISTINCT marca) FROM cars) AS registros
UNION ALL SELECT 'dim_combustible', (SELECT count(DISTINCT combustible) FROM cars)
UNION ALL SELECT 'dim_coche', (SELECT count(*) FROM cars)
UNION ALL SELECT 'dim_customer', (SELECT count(DISTINCT customer_id) FROM sales)
UNION ALL SELECT 'dim_dealer', (SELECT count(DISTINCT dealer_id) FROM sales)
UNION ALL SELECT 'dim_salesperson', (SELECT count(DISTINCT salesperson_id) FROM sales)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM sales)
