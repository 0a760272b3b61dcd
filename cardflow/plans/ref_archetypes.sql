-- Distinct untrimmed archetype values.
SELECT DISTINCT archetype AS archetype_id, archetype AS descripcion
FROM flat_cards WHERE archetype IS NOT NULL
ORDER BY archetype_id
