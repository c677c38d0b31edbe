SELECT coche_id AS car_id, precio_usd FROM cleaned_cars
