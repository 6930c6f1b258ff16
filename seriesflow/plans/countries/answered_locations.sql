SELECT response_id, metric, pos, country_code, province, cardinality(history)::INTEGER AS n_entries
FROM {{answered_elements}}
