-- Person keys carrying two or more distinct (name, age) pairs, nulls compared as values.
SELECT order_id, version, count(*) AS "rows", count(DISTINCT (name, age)) AS persons
FROM order_people
GROUP BY order_id, version
HAVING count(DISTINCT (name, age)) >= 2
