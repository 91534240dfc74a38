, baskets AS (SELECT DISTINCT order_id, product_id FROM order_items_priced WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / (SELECT n FROM n) AS support
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
