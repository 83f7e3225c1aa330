-- Both transformer registries merged, one row per asset, with the registries listing it.
SELECT t.asset_id, bool_or(t.mount = 'pole') AS in_pole_registry, bool_or(t.mount = 'station') AS in_station_registry,
  min(t.name) AS name, min(t.city_id) AS city_id, min(t.crew_id) AS crew_id, min(t.rural_flag) AS rural_flag,
  min(t.ownership_code) AS ownership_code, min(t.rating) AS rating, min(t.voltage_class) AS voltage_class,
  min(t.run_state) AS run_state, min(t.commissioned_at) AS commissioned_at
FROM transformers t GROUP BY t.asset_id
