SELECT DISTINCT obj AS entity
FROM graph_triples
WHERE predicate = 'P17' AND obj IS NOT NULL
    AND subject IN (SELECT subject FROM graph_triples WHERE predicate = 'P31' AND obj = 'Q515')
