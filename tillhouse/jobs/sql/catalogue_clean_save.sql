SELECT product_id, title, CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END AS rating,
    coalesce(maincateg, 'Men') AS maincateg, platform, price, actprice, norating, noreviews,
    star_5f, star_4f, star_3f, star_2f, star_1f, fulfilled
FROM rated_catalogue
