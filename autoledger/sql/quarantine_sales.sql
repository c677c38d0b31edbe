SELECT txn_ref, rule FROM (
    SELECT d.txn_ref,
        [CASE WHEN d.sale_date IS NULL THEN 'sale_date' END,
         CASE WHEN d.quantity IS NULL OR d.quantity NOT BETWEEN 1 AND 32767 THEN 'quantity' END,
         CASE WHEN d.unit_price IS NULL OR d.unit_price <= 0 THEN 'unit_price' END,
         CASE WHEN d.total_price IS NULL OR d.total_price <= 0 THEN 'total_price' END,
         CASE WHEN coalesce(trim(d.customer_id), '') = '' OR length(d.customer_id) > 10 THEN 'customer_id' END,
         CASE WHEN coalesce(trim(d.dealer_id), '') = '' OR length(d.dealer_id) > 10 THEN 'dealer_id' END,
         CASE WHEN coalesce(trim(d.salesperson_id), '') = '' OR length(d.salesperson_id) > 10 THEN 'salesperson_id' END,
         CASE WHEN coalesce(trim(d.country), '') = '' OR length(d.country) > 50 THEN 'country' END,
         CASE WHEN d.payment_method IS NULL OR d.payment_method NOT IN ('Cash', 'Financing', 'Leasing') THEN 'payment_method' END,
         CASE WHEN d.car_id IS NULL OR d.car_id NOT IN (SELECT coche_id FROM cars) THEN 'car_id' END] AS rules
    FROM deduped d
), UNNEST(rules) AS u(rule)
WHERE rule IS NOT NULL
