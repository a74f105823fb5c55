SELECT * FROM customer_feed WHERE city = 'Josaka'
