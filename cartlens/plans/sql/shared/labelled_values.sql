-- One row per feature of every pair labelled 0 or 1.
UNPIVOT (SELECT * FROM closed_features WHERE label IN (0, 1))
ON COLUMNS(* EXCLUDE (row_id, label)) INTO NAME feature VALUE value
