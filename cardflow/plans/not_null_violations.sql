-- Staged card rows breaking a required-field rule, one row per broken rule.
SELECT card_id, ingesta_id, ingesta_ts, 'card_id' AS column_name FROM stage_cards WHERE card_id IS NULL
UNION ALL SELECT card_id, ingesta_id, ingesta_ts, 'ingesta_id' FROM stage_cards WHERE ingesta_id IS NULL
UNION ALL SELECT card_id, ingesta_id, ingesta_ts, 'ingesta_ts' FROM stage_cards WHERE ingesta_ts IS NULL
UNION ALL SELECT card_id, ingesta_id, ingesta_ts, 'card_name' FROM stage_cards WHERE card_name IS NULL
UNION ALL SELECT card_id, ingesta_id, ingesta_ts, 'card_type_id' FROM stage_cards WHERE card_type_id IS NULL
