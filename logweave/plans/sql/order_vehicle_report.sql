-- Each person row with its key's kept vehicle (smallest name) and the rendered report line.
WITH kept AS (
  SELECT order_id, car_version, min(vehicle_name) AS vehicle_name
  FROM order_vehicles GROUP BY order_id, car_version
),
j AS (
  SELECT p.order_id, p.version, p.name, p.age, coalesce(k.matched, false) AS has_vehicle,
         k.vehicle_name, k.car_version
  FROM order_people p
  LEFT JOIN (SELECT *, true AS matched FROM kept) k
    ON p.order_id IS NOT DISTINCT FROM k.order_id AND p.version IS NOT DISTINCT FROM k.car_version
)
SELECT *,
  '*************OrderID : ' || coalesce(order_id, 'null') || ' Version : ' || coalesce(CAST(version AS VARCHAR), 'null')
  || ' ' || chr(10) || ' Person : Person{name=''' || coalesce(name, 'null') || ''', age=' || coalesce(CAST(age AS VARCHAR), 'null')
  || ', version=' || coalesce(CAST(version AS VARCHAR), 'null') || ', orderId=''' || coalesce(order_id, 'null') || '''}'
  || chr(10) || 'vehicle : '
  || CASE WHEN has_vehicle THEN 'Vehicle{vehicleName=''' || coalesce(vehicle_name, 'null') || ''', carVersion='
          || coalesce(CAST(car_version AS VARCHAR), 'null') || ', orderId=''' || coalesce(order_id, 'null') || '''}'
          ELSE 'null' END AS report
FROM j
