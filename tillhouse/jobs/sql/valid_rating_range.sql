SELECT * FROM rated_catalogue WHERE rating BETWEEN 1.0 AND 5.0 AND NOT isnan(rating)
