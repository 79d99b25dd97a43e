SELECT feature, label, count(*) AS n_rows, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, median(value) AS median_value, max(value) AS max_value
FROM labelled_values
GROUP BY feature, label
