SELECT row_id, label,
       [age_range, gender, total_logs, unique_item_ids, categories, browse_days,
        one_clicks, shopping_carts, purchase_times, favourite_times] AS features
FROM closed_features
