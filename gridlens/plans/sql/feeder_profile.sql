-- Registered feeders with a known crew, with the crew's name and parent.
SELECT DISTINCT f.asset_id, f.name, f.city_id, f.crew_id, o.unit_name AS crew_name, o.parent_id AS crew_parent_id,
  o.parent_name AS crew_parent_name, f.rural_flag, f.line_type, f.rating, f.length, f.voltage_class, f.commissioned_at
FROM feeders f JOIN org_units o ON o.unit_id = f.crew_id
