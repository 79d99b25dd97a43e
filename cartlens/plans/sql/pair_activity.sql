SELECT * FROM activity_by_pair
