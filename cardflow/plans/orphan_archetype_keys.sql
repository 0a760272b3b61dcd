-- Staged archetype keys with no exact row in the archetype lookup.
SELECT archetype_id, count(*) AS n_records, count(DISTINCT card_id) AS n_cards
FROM stage_cards s
WHERE archetype_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ref_archetypes r WHERE r.archetype_id = s.archetype_id)
GROUP BY archetype_id
