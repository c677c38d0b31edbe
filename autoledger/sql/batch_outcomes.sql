SELECT batch_no, bad_rows = 0 AS accepted, rows, bad_rows,
       CASE WHEN bad_rows > 0 THEN concat_ws(', ',
           CASE WHEN bad_sale_date > 0 THEN 'sale_date' END,
           CASE WHEN bad_quantity > 0 THEN 'quantity' END,
           CASE WHEN bad_unit_price > 0 THEN 'unit_price' END,
           CASE WHEN bad_total_price > 0 THEN 'total_price' END,
           CASE WHEN bad_customer_id > 0 THEN 'customer_id' END,
           CASE WHEN bad_dealer_id > 0 THEN 'dealer_id' END,
           CASE WHEN bad_salesperson_id > 0 THEN 'salesperson_id' END,
           CASE WHEN bad_country > 0 THEN 'country' END,
           CASE WHEN bad_payment_method > 0 THEN 'payment_method' END,
           CASE WHEN bad_car_id > 0 THEN 'car_id' END) END AS broken_rules,
       bad_sale_date, bad_quantity, bad_unit_price, bad_total_price, bad_customer_id,
       bad_dealer_id, bad_salesperson_id, bad_country, bad_payment_method, bad_car_id
FROM (
    SELECT batch_no, count(*) AS rows,
        count(*) FILTER (WHERE b_sale_date OR b_quantity OR b_unit_price OR b_total_price OR b_customer_id
                         OR b_dealer_id OR b_salesperson_id OR b_country OR b_payment_method OR b_car_id) AS bad_rows,
        count(*) FILTER (WHERE b_sale_date) AS bad_sale_date,
        count(*) FILTER (WHERE b_quantity) AS bad_quantity,
        count(*) FILTER (WHERE b_unit_price) AS bad_unit_price,
        count(*) FILTER (WHERE b_total_price) AS bad_total_price,
        count(*) FILTER (WHERE b_customer_id) AS bad_customer_id,
        count(*) FILTER (WHERE b_dealer_id) AS bad_dealer_id,
        count(*) FILTER (WHERE b_salesperson_id) AS bad_salesperson_id,
        count(*) FILTER (WHERE b_country) AS bad_country,
        count(*) FILTER (WHERE b_payment_method) AS bad_payment_method,
        count(*) FILTER (WHERE b_car_id) AS bad_car_id
    FROM (
        SELECT batch_no,
            sale_date IS NULL AS b_sale_date,
            coalesce(quantity NOT BETWEEN 1 AND 32767, true) AS b_quantity,
            coalesce(unit_price <= 0, true) AS b_unit_price,
            coalesce(total_price <= 0, true) AS b_total_price,
            coalesce(trim(customer_id), '') = '' OR coalesce(length(customer_id) > 10, false) AS b_customer_id,
            coalesce(trim(dealer_id), '') = '' OR coalesce(length(dealer_id) > 10, false) AS b_dealer_id,
            coalesce(trim(salesperson_id), '') = '' OR coalesce(length(salesperson_id) > 10, false) AS b_salesperson_id,
            coalesce(trim(country), '') = '' OR coalesce(length(country) > 50, false) AS b_country,
            coalesce(payment_method NOT IN ('Cash', 'Financing', 'Leasing'), true) AS b_payment_method,
            car_id IS NULL OR car_id NOT IN (SELECT coche_id FROM cars) AS b_car_id
        FROM (
            SELECT DISTINCT
                txn_ref,
                batch_no,
                CASE WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(sale_date AS DATE) END AS sale_date,
                customer_id, dealer_id, salesperson_id, car_id,
                CASE WHEN TRY_CAST(quantity AS INTEGER) BETWEEN -32768 AND 32767 THEN CAST(TRY_CAST(quantity AS INTEGER) AS SMALLINT) END AS quantity,
                TRY_CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
                TRY_CAST(total_price AS DECIMAL(14,2)) AS total_price,
                payment_method, country
            FROM sale_batches
        )
    )
    GROUP BY batch_no
)
