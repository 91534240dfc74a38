, per AS (SELECT product_id, sum(net_amount) AS net_amount FROM order_items_priced GROUP BY product_id HAVING sum(net_amount) IS NOT NULL),
ranked AS (SELECT product_id, net_amount, rank() OVER (ORDER BY net_amount DESC) AS rank FROM per)
SELECT r.product_id, p.product_name, CAST(r.net_amount AS DOUBLE) AS net_amount, CAST(r.rank AS INTEGER) AS rank
FROM ranked r LEFT JOIN current_products p ON r.product_id = p.product_id
WHERE r.rank <= 10
