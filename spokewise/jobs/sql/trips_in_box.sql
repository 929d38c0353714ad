-- Trips that start in the map window, its borders included.
SELECT * FROM rides WHERE start_lng BETWEEN -74.00 AND -73.95 AND start_lat BETWEEN 40.70 AND 40.75
