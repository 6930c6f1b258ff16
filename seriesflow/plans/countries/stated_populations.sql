SELECT subject AS entity, obj AS population_text,
    IF(regexp_full_match(obj, '[0-9]{1,18}'), try_cast(obj AS BIGINT), NULL) AS population
FROM graph_triples
WHERE predicate = 'P1082' AND obj IS NOT NULL
