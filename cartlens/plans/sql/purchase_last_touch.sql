SELECT bought.user_id, bought.item_id, strftime(bought.day, '%m%d') AS purchase_day,
       touch.time_stamp AS touch_day, touch.action_type AS touch_action,
       CAST(bought.day - touch.day AS INT) AS days_between
FROM basket_items bought
LEFT JOIN dated_log touch
  ON touch.user_id = bought.user_id AND touch.item_id = bought.item_id
 AND touch.day < bought.day AND touch.action_type IN (0, 1, 3)
QUALIFY row_number() OVER (
    PARTITION BY bought.user_id, bought.item_id, bought.day
    ORDER BY touch.day DESC, list_position([1, 3, 0], touch.action_type)
) = 1
