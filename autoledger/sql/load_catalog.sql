SELECT * FROM cars
