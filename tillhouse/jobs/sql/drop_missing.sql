SELECT * FROM rated_catalogue
WHERE product_id IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND maincateg IS NOT NULL AND platform IS NOT NULL AND price IS NOT NULL AND actprice IS NOT NULL
  AND norating IS NOT NULL AND noreviews IS NOT NULL AND star_5f IS NOT NULL AND star_4f IS NOT NULL
  AND star_3f IS NOT NULL AND star_2f IS NOT NULL AND star_1f IS NOT NULL AND fulfilled IS NOT NULL
