SELECT count_if(product_id IS NULL) AS product_id, count_if(title IS NULL) AS title,
    count_if(rating IS NULL) AS rating, count_if(maincateg IS NULL) AS maincateg,
    count_if(platform IS NULL) AS platform, count_if(price IS NULL) AS price,
    count_if(actprice IS NULL) AS actprice, count_if(norating IS NULL) AS norating,
    count_if(noreviews IS NULL) AS noreviews, count_if(star_5f IS NULL) AS star_5f,
    count_if(star_4f IS NULL) AS star_4f, count_if(star_3f IS NULL) AS star_3f,
    count_if(star_2f IS NULL) AS star_2f, count_if(star_1f IS NULL) AS star_1f,
    count_if(fulfilled IS NULL) AS fulfilled
FROM rated_catalogue
