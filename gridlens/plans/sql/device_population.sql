-- Distinct registered transformers per unit at levels 3, 4, 5 and 8 and per area.
SELECT unit_id, unit_level, area, count(DISTINCT asset_id) AS devices FROM {{_transformer_targets}} GROUP BY ALL
