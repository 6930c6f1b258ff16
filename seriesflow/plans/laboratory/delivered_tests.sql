SELECT * EXCLUDE (replikation_dt) FROM lab_tests
