SELECT * FROM gold_daily_sales ORDER BY order_date DESC NULLS LAST
