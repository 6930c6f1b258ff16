SELECT * FROM {{delivered_outcome_counts}}
