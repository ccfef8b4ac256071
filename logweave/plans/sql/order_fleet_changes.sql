-- Set difference of the fleets of neighbouring versions of an order.
WITH f AS (
  SELECT DISTINCT order_id, car_version AS version, vehicle_name FROM order_vehicles
  WHERE order_id IS NOT NULL AND car_version IS NOT NULL AND vehicle_name IS NOT NULL
),
k AS (
  SELECT order_id, version FROM order_people UNION SELECT order_id, car_version FROM order_vehicles
),
v AS (
  SELECT order_id, version, lag(version) OVER (PARTITION BY order_id ORDER BY version) AS previous_version
  FROM k WHERE order_id IS NOT NULL AND version IS NOT NULL
)
SELECT v.order_id, v.version, v.previous_version, f.vehicle_name, 'added' AS change
FROM v JOIN f ON f.order_id = v.order_id AND f.version = v.version
LEFT JOIN f o ON o.order_id = v.order_id AND o.version = v.previous_version AND o.vehicle_name = f.vehicle_name
WHERE v.previous_version IS NOT NULL AND o.vehicle_name IS NULL
UNION ALL
SELECT v.order_id, v.version, v.previous_version, f.vehicle_name, 'dropped' AS change
FROM v JOIN f ON f.order_id = v.order_id AND f.version = v.previous_version
LEFT JOIN f n ON n.order_id = v.order_id AND n.version = v.version AND n.vehicle_name = f.vehicle_name
WHERE n.vehicle_name IS NULL
