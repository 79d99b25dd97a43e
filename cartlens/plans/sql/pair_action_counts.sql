SELECT user_id, merchant_id, one_clicks, shopping_carts, purchase_times, favourite_times
FROM activity_by_pair
