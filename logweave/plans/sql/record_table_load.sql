-- Batch persons under the declared person schema.
SELECT name, age, version, order_id AS "orderId" FROM order_people
