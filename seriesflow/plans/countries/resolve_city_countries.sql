WITH RECURSIVE triples AS (
    SELECT DISTINCT subject, predicate, obj FROM graph_triples WHERE obj IS NOT NULL
), kinds(kind) AS (
    SELECT 'Q515'
    UNION
    SELECT subject FROM triples JOIN kinds ON predicate = 'P279' AND obj = kind
), walks(city, entity, path) AS (
    SELECT DISTINCT subject, subject, []::VARCHAR[]
    FROM triples JOIN kinds ON predicate = 'P31' AND obj = kind
    UNION ALL
    SELECT city, obj, list_append(path, obj)
    FROM walks JOIN triples ON predicate = 'P131' AND subject = entity
    WHERE NOT list_contains(path, obj)
)
SELECT city, entity, obj AS countrycode, min(len(path))::INTEGER AS hops
FROM walks JOIN triples ON predicate = 'P298' AND subject = entity
WHERE len(path) > 0
GROUP BY ALL
