-- Staged cards: trimmed names, blank classifications as null, four type flags.
SELECT card_id, ingesta_id, ingesta_ts, es_mock,
       trim(card_name, ' ') AS card_name,
       card_type AS card_type_id,
       nullif(trim(race, ' '), '') AS race_id,
       nullif(trim(attribute, ' '), '') AS attribute_id,
       nullif(trim(archetype, ' '), '') AS archetype_id,
       atk, def, level, views, viewsweek, upvotes, downvotes, tcg_date, ocg_date, has_effect,
       coalesce(lower(card_type) LIKE '%monster%', FALSE) AS is_monster,
       coalesce(lower(card_type) LIKE '%spell%', FALSE) AS is_spell,
       coalesce(lower(card_type) LIKE '%trap%', FALSE) AS is_trap,
       coalesce(lower(card_type) LIKE '%fusion%' OR lower(card_type) LIKE '%synchro%'
                OR lower(card_type) LIKE '%xyz%' OR lower(card_type) LIKE '%link%', FALSE) AS is_extra_deck
FROM flat_cards
