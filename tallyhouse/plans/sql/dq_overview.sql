SELECT customers.n AS customer_count, products.n AS product_count, orders.n AS order_count, lines.n AS line_count,
    first_date, last_date
FROM (SELECT count(*) AS n FROM dim_cliente) customers,
    (SELECT count(*) AS n FROM dim_producto) products,
    (SELECT count(*) AS n, min(fecha) AS first_date, max(fecha) AS last_date FROM fact_pedido) orders,
    (SELECT count(*) AS n FROM fact_pedido_item) lines
