-- Vehicle keys with two or more distinct names (null counts), and the kept name.
SELECT order_id, car_version, count(*) AS "rows",
       count(DISTINCT vehicle_name) + max(CASE WHEN vehicle_name IS NULL THEN 1 ELSE 0 END) AS distinct_names,
       min(vehicle_name) AS kept_name
FROM order_vehicles
GROUP BY order_id, car_version
HAVING count(DISTINCT vehicle_name) + max(CASE WHEN vehicle_name IS NULL THEN 1 ELSE 0 END) >= 2
