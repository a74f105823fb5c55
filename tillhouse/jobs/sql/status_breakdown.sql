SELECT upper(trim(status, ' ')) AS status, count(*) AS rows,
    coalesce(upper(trim(status, ' ')) IN ('COMPLETED', 'PENDING', 'SHIPPED', 'CANCELLED', 'RETURNED'), false) AS valid
FROM order_feed
GROUP BY upper(trim(status, ' '))
