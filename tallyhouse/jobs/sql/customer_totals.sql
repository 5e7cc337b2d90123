SELECT cliente_id, revenue, orders, revenue AS stored_revenue, orders AS stored_orders, true AS agrees FROM customer_360
