SELECT order_id, order_date,
       CASE (order_id % 3 + 3) % 3 WHEN 0 THEN strftime(order_date, '%Y-%m-%d')
                                   WHEN 1 THEN strftime(order_date, '%Y-%m-%d %H:%M:%S')
                                   ELSE strftime(order_date, '%d/%m/%Y') END AS order_date_text
FROM orders_latest
