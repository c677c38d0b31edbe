SELECT txn_ref, broken = 0 AS recuperada, broken AS reglas_rotas
FROM (
    SELECT txn_ref,
           CAST((sale_date IS NULL) AS BIGINT) + CAST(NOT coalesce(quantity BETWEEN 1 AND 32767, false) AS BIGINT)
           + CAST(NOT coalesce(unit_price > 0, false) AS BIGINT) + CAST(NOT coalesce(total_price > 0, false) AS BIGINT)
           + CAST(NOT coalesce(trim(customer_id) <> '' AND length(customer_id) <= 10, false) AS BIGINT)
           + CAST(NOT coalesce(trim(dealer_id) <> '' AND length(dealer_id) <= 10, false) AS BIGINT)
           + CAST(NOT coalesce(trim(salesperson_id) <> '' AND length(salesperson_id) <= 10, false) AS BIGINT)
           + CAST(NOT coalesce(trim(country) <> '' AND length(country) <= 50, false) AS BIGINT)
           + CAST(NOT coalesce(lower(trim(payment_method, ' ')) IN ('cash', 'financing', 'leasing'), false) AS BIGINT)
           + CAST(NOT coalesce(car_id IN (SELECT coche_id FROM cars), false) AS BIGINT) AS broken
    FROM deduped
    WHERE txn_ref NOT IN (SELECT txn_ref FROM sales)
)
