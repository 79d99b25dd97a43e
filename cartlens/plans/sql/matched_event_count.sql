SELECT count(*) AS n_events FROM unlisted_engagement
