WITH sold AS (
    SELECT order_date, product_category, gross_revenue FROM gold_daily_sales WHERE order_date IS NOT NULL
), calendar AS (
    SELECT product_category, CAST(unnest(generate_series(
        CAST(min(order_date) AS TIMESTAMP), (SELECT CAST(max(order_date) AS TIMESTAMP) FROM sold), INTERVAL 1 DAY
    )) AS DATE) AS order_date
    FROM sold GROUP BY product_category
), revenue AS (
    SELECT c.order_date, c.product_category, coalesce(s.gross_revenue, 0) AS revenue
    FROM calendar c LEFT JOIN sold s
        ON c.order_date = s.order_date AND c.product_category IS NOT DISTINCT FROM s.product_category
), compared AS (
    SELECT *, count(*) OVER before AS days, avg(revenue) OVER before AS expected,
        stddev_samp(CAST(revenue AS DOUBLE)) OVER before AS spread
    FROM revenue
    WINDOW before AS (PARTITION BY product_category ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT order_date, product_category, revenue, expected, spread FROM compared
WHERE days = 28 AND abs(revenue - expected) > 3 * spread AND abs(revenue - expected) > 0.01
