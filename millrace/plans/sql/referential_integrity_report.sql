SELECT 'shop_orders.customer_id->customer_extracts' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE c.customer_id IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE c.customer_id IS NOT NULL AND p.k IS NULL) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id IS NOT NULL AND p.k IS NULL) AS BIGINT) AS orphan_keys
FROM (SELECT DISTINCT * FROM shop_orders) c LEFT JOIN (SELECT DISTINCT customer_id AS k FROM customer_extracts) p ON c.customer_id = p.k
UNION ALL
SELECT 'shop_orders.store_id->stores', count(*), count(*) FILTER (WHERE c.store_id IS NULL),
       count(*) FILTER (WHERE c.store_id IS NOT NULL AND p.k IS NULL),
       count(DISTINCT c.store_id) FILTER (WHERE c.store_id IS NOT NULL AND p.k IS NULL)
FROM (SELECT DISTINCT * FROM shop_orders) c LEFT JOIN (SELECT DISTINCT store_id AS k FROM stores) p ON c.store_id = p.k
UNION ALL
SELECT 'order_lines.order_id->shop_orders', count(*), count(*) FILTER (WHERE c.order_id IS NULL),
       count(*) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL),
       count(DISTINCT c.order_id) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL)
FROM (SELECT DISTINCT * FROM order_lines) c LEFT JOIN (SELECT DISTINCT order_id AS k FROM shop_orders) p ON c.order_id = p.k
UNION ALL
SELECT 'payments.order_id->shop_orders', count(*), count(*) FILTER (WHERE c.order_id IS NULL),
       count(*) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL),
       count(DISTINCT c.order_id) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL)
FROM (SELECT DISTINCT * FROM payments) c LEFT JOIN (SELECT DISTINCT order_id AS k FROM shop_orders) p ON c.order_id = p.k
UNION ALL
SELECT 'order_returns.order_id->shop_orders', count(*), count(*) FILTER (WHERE c.order_id IS NULL),
       count(*) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL),
       count(DISTINCT c.order_id) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL)
FROM (SELECT DISTINCT * FROM order_returns) c LEFT JOIN (SELECT DISTINCT order_id AS k FROM shop_orders) p ON c.order_id = p.k
UNION ALL
SELECT 'order_lines.product_id->product_extracts', count(*), count(*) FILTER (WHERE c.product_id IS NULL),
       count(*) FILTER (WHERE c.product_id IS NOT NULL AND p.k IS NULL),
       count(DISTINCT c.product_id) FILTER (WHERE c.product_id IS NOT NULL AND p.k IS NULL)
FROM (SELECT DISTINCT * FROM order_lines) c LEFT JOIN (SELECT DISTINCT product_id AS k FROM product_extracts) p ON c.product_id = p.k
