-- Every person row with each vehicle row of its key (nulls match), or with none.
SELECT p.order_id, p.version, p.name, p.age, coalesce(v.matched, false) AS has_vehicle,
       v.vehicle_name, v.car_version
FROM order_people p
LEFT JOIN (SELECT *, true AS matched FROM order_vehicles) v
  ON p.order_id IS NOT DISTINCT FROM v.order_id AND p.version IS NOT DISTINCT FROM v.car_version
