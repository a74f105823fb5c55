SELECT page_id, id, title, description, price FROM api_products
