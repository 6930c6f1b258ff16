SELECT region_code, datum AS date,
    avg(number_of_tests) FILTER (outcome_tests = 'Negative') AS newtestednegative,
    avg(number_of_tests) FILTER (outcome_tests = 'Positive') AS newtestedpositive,
    newtestednegative + newtestedpositive AS newtested,
    count(*) AS n_rows
FROM lab_tests
WHERE region_code IS NOT NULL AND datum IS NOT NULL AND number_of_tests IS NOT NULL
    AND outcome_tests IN ('Negative', 'Positive')
GROUP BY region_code, datum
