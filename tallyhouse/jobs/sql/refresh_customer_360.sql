FROM customer_360
