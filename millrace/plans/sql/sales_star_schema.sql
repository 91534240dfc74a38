-- Each valid line with the customer and product versions in force at order time.
, customer_at AS (
    SELECT o.order_id, c.loyalty_tier,
           row_number() OVER (PARTITION BY o.order_id ORDER BY c.valid_from DESC, c.extract_id DESC) AS pick
    FROM orders_latest o JOIN customers_scd2 c
      ON o.customer_id = c.customer_id AND c.valid_from <= o.order_date AND (c.is_current OR o.order_date < c.valid_to)
),
product_at AS (
    SELECT k.order_id, k.product_id, p.category, p.unit_price,
           row_number() OVER (PARTITION BY k.order_id, k.product_id ORDER BY p.valid_from DESC, p.extract_id DESC) AS pick
    FROM (SELECT DISTINCT i.order_id, i.product_id, o.order_date
          FROM order_items_priced i JOIN orders_latest o ON i.order_id = o.order_id) k
    JOIN products_scd2 p
      ON k.product_id = p.product_id AND p.valid_from <= k.order_date AND (p.is_current OR k.order_date < p.valid_to)
)
SELECT i.order_item_id, i.order_id, CAST(o.order_date AS DATE) AS order_day, o.customer_id, c.loyalty_tier AS tier_at_order,
       i.product_id, p.category AS category_at_order, p.unit_price AS list_price_at_order, s.region, i.quantity, i.net_amount
FROM order_items_priced i
LEFT JOIN orders_latest o ON i.order_id = o.order_id
LEFT JOIN stores s ON o.store_id = s.store_id
LEFT JOIN customer_at c ON i.order_id = c.order_id AND c.pick = 1
LEFT JOIN product_at p ON i.order_id = p.order_id AND i.product_id = p.product_id AND p.pick = 1
