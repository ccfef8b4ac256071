-- Per vehicle key (null a value), the smallest vehicle_name; null only if all are null.
SELECT order_id, car_version, min(vehicle_name) AS vehicle_name
FROM order_vehicles
GROUP BY order_id, car_version
