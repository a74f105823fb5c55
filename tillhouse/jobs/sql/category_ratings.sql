SELECT coalesce(maincateg, 'Men') AS maincateg,
    avg(CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END) AS avg_rating,
    sum(CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END) AS total_rating
FROM rated_catalogue
GROUP BY coalesce(maincateg, 'Men')
