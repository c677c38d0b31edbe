SELECT CAST(year(sale_date) AS INTEGER) AS anio, CAST(quarter(sale_date) AS INTEGER) AS trimestre,
       'Q' || CAST(quarter(sale_date) AS VARCHAR) AS label_trimestre,
       count(*) AS num_ventas, CAST(sum(total_price) AS DECIMAL(38,2)) AS ingresos
FROM sales
GROUP BY year(sale_date), quarter(sale_date)
