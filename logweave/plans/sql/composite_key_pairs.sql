-- Each vehicle row with its (order id, version) key in front.
SELECT order_id AS key_order_id, car_version AS key_version, vehicle_name, car_version, order_id
FROM order_vehicles
