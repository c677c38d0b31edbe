SELECT coche_id AS car_id, velocidad_max_kmh, aceleracion_0_100 FROM cleaned_cars
