, months AS (
    SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS order_month, date_trunc('month', d) + INTERVAL 1 MONTH AS closes
    FROM (SELECT CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')
                      WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
                      WHEN regexp_full_match(order_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(order_date, '%d/%m/%Y') END AS d
          FROM shop_orders) WHERE d IS NOT NULL
),
-- Every month's view of the orders: the latest version landed by its close.
orders_at_close AS (
    SELECT m.order_month, m.closes, s.order_id, s.order_date,
           row_number() OVER (PARTITION BY m.order_month, s.order_id
                              ORDER BY s.landed_at DESC, s.status DESC, s.customer_id DESC, s.store_id DESC, s.order_date DESC, s.channel DESC) AS rn
    FROM months m JOIN shop_orders s ON s.landed_at AT TIME ZONE 'UTC' <= m.closes
),
closed_orders AS (
    SELECT * FROM orders_at_close WHERE rn = 1 AND order_month = CAST(date_trunc('month',
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')
                WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(order_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(order_date, '%d/%m/%Y') END) AS DATE)
),
closed AS (
    SELECT o.order_month, count(DISTINCT l.order_id) AS orders, coalesce(sum(l.net_amount), 0) AS net
    FROM closed_orders o JOIN order_items_priced l ON l.order_id = o.order_id AND l.landed_at <= o.closes
    WHERE EXISTS (SELECT 1 FROM product_extracts p WHERE p.product_id = l.product_id AND p.extracted_at AT TIME ZONE 'UTC' <= o.closes)
    GROUP BY o.order_month
),
final AS (
    SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, count(DISTINCT l.order_id) AS orders, coalesce(sum(l.net_amount), 0) AS net
    FROM orders_latest o JOIN order_items_priced l ON l.order_id = o.order_id WHERE o.order_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(f.order_month, c.order_month) AS order_month, CAST(coalesce(c.orders, 0) AS BIGINT) AS closed_orders,
       CAST(coalesce(c.net, 0) AS DOUBLE) AS closed_net_amount, CAST(coalesce(f.orders, 0) AS BIGINT) AS final_orders,
       CAST(coalesce(f.net, 0) AS DOUBLE) AS final_net_amount
FROM final f FULL JOIN closed c ON f.order_month = c.order_month
