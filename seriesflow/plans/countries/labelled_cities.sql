SELECT DISTINCT kind.subject AS city, name.obj AS citylabel, code.subject AS entity,
    code.obj AS countrycode
FROM graph_triples AS kind
JOIN graph_triples AS country ON country.subject = kind.subject AND country.predicate = 'P17'
JOIN graph_triples AS code ON code.subject = country.obj AND code.predicate = 'P298'
LEFT JOIN graph_triples AS name ON name.subject = kind.subject
    AND name.predicate = 'label' AND name.lang = 'en' AND name.obj IS NOT NULL
WHERE kind.predicate = 'P31' AND kind.obj = 'Q515' AND code.obj IS NOT NULL
