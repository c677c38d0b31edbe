SELECT dealer_id,
       count(DISTINCT country) AS num_paises,
       count(DISTINCT salesperson_id) AS num_vendedores,
       count(*) AS num_ventas,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS ingresos
FROM sales
GROUP BY dealer_id
