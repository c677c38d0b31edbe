SELECT coche_id AS car_id, combustible FROM cleaned_cars
