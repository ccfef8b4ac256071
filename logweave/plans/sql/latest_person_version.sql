-- Per order id, the row with the highest version (null lowest), ties by name then age.
SELECT order_id, version, name, age
FROM (
  SELECT DISTINCT * FROM order_people
) p
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY version DESC NULLS LAST, name ASC NULLS LAST, age ASC NULLS LAST) = 1
