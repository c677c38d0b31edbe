-- The loaded warehouse over the raw tables car_catalog and sale_feed:
-- cars = loaded catalogue (one row per car_id, cleaned, within length limits)
-- typed = sale_feed typed; deduped = first arrival per txn_ref;
-- sales = accepted sales (every load rule passes, car in cars).
raw_cars AS (
    SELECT DISTINCT * FROM car_catalog
),
priced_cars AS (
    SELECT *,
        TRY_CAST(NULLIF(regexp_extract(regexp_replace(price, '[$,]', '', 'g'), '-?[0-9]+(\.[0-9]+)?', 0), '') AS DECIMAL(12,2)) AS parsed_price
    FROM raw_cars
),
cleaned_cars AS (
    SELECT
        car_id AS coche_id,
        upper(trim(brand)) AS marca,
        model AS modelo,
        engine AS motor,
        capacity AS cc_bateria,
        power AS caballos_hp,
        TRY_CAST(NULLIF(regexp_extract(top_speed, '[0-9]+', 0), '') AS INTEGER) AS velocidad_max_kmh,
        TRY_CAST(round(TRY_CAST(NULLIF(regexp_extract(acceleration, '[0-9]+(\.[0-9]{1,2})?', 0), '') AS DECIMAL(38,2)), 1) AS DECIMAL(4,1)) AS aceleracion_0_100,
        CASE WHEN parsed_price > 0 THEN parsed_price END AS precio_usd,
        CASE
            WHEN regexp_matches(lower(fuel), 'hybrid|plug') THEN 'Hybrid'
            WHEN regexp_matches(lower(fuel), 'hydrogen') THEN 'Hydrogen'
            WHEN regexp_matches(lower(fuel), 'electric|\bev\b') THEN 'Electric'
            WHEN regexp_matches(lower(fuel), 'petrol|gasoline') THEN 'Petrol'
            WHEN regexp_matches(lower(fuel), 'diesel') THEN 'Diesel'
            WHEN trim(fuel) <> '' THEN 'Other'
        END AS combustible,
        seats AS asientos,
        torque AS torque_nm
    FROM priced_cars
),
cars AS (
    SELECT * FROM cleaned_cars
    WHERE coalesce(length(marca) <= 100, true)
      AND coalesce(length(modelo) <= 150, true)
      AND coalesce(length(motor) <= 150, true)
      AND coalesce(length(cc_bateria) <= 50, true)
      AND coalesce(length(caballos_hp) <= 50, true)
      AND coalesce(length(torque_nm) <= 50, true)
      AND coalesce(length(asientos) <= 10, true)
),
typed AS (
    SELECT
        txn_ref,
        CASE WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(sale_date AS DATE) END AS sale_date,
        customer_id,
        dealer_id,
        salesperson_id,
        car_id,
        CASE WHEN TRY_CAST(quantity AS INTEGER) BETWEEN -32768 AND 32767 THEN CAST(TRY_CAST(quantity AS INTEGER) AS SMALLINT) END AS quantity,
        TRY_CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
        TRY_CAST(total_price AS DECIMAL(14,2)) AS total_price,
        payment_method,
        country,
        received_at
    FROM sale_feed
),
deduped AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_ref ORDER BY received_at) AS arrival FROM typed
    ) WHERE arrival = 1
),
copies AS (
    SELECT txn_ref, min(received_at) AS received_at, count(*) AS copies FROM sale_feed GROUP BY txn_ref
),
sales AS (
    SELECT txn_ref, sale_date, customer_id, dealer_id, salesperson_id, car_id AS coche_id,
           quantity, unit_price, total_price, payment_method, country
    FROM deduped
    WHERE sale_date IS NOT NULL
      AND quantity BETWEEN 1 AND 32767
      AND unit_price > 0
      AND total_price > 0
      AND trim(customer_id) <> '' AND length(customer_id) <= 10
      AND trim(dealer_id) <> '' AND length(dealer_id) <= 10
      AND trim(salesperson_id) <> '' AND length(salesperson_id) <= 10
      AND trim(country) <> '' AND length(country) <= 50
      AND payment_method IN ('Cash', 'Financing', 'Leasing')
      AND car_id IN (SELECT coche_id FROM cars)
)
