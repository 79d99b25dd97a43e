SELECT * FROM burst_days
