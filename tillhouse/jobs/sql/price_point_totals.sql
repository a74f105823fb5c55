SELECT price, sum(price) AS total_price FROM api_products GROUP BY price
