SELECT * FROM car_catalog
