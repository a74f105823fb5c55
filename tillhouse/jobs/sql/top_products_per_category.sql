SELECT product_category, CAST(rank AS INTEGER) AS rank, product_id, product_name, total_revenue, times_ordered
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY total_revenue DESC NULLS LAST,
        product_id ASC NULLS LAST, product_name ASC NULLS LAST) AS rank
    FROM gold_product_performance
) WHERE rank <= 3
