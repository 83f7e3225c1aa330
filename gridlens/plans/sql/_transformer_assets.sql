SELECT asset_id, min(name) AS name, min(city_id) AS city_id, min(crew_id) AS crew_id, min(rural_flag) AS rural_flag,
  min(ownership_code) AS ownership_code, min(rating) AS rating, min(voltage_class) AS voltage_class,
  min(run_state) AS run_state, min(commissioned_at) AS commissioned_at
FROM transformers GROUP BY asset_id
