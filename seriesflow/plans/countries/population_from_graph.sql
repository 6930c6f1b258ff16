SELECT DISTINCT entity, code.obj AS countrycode, name.obj AS countrylabel, population
FROM {{countries_with_cities}}
JOIN {{stated_populations}} USING (entity)
JOIN graph_triples AS code ON code.subject = entity AND code.predicate = 'P298'
LEFT JOIN graph_triples AS name ON name.subject = entity
    AND name.predicate = 'label' AND name.lang = 'en' AND name.obj IS NOT NULL
WHERE population IS NOT NULL AND code.obj IS NOT NULL
