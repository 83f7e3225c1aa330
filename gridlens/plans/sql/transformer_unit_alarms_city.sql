-- Transformer alarm summary per period of every grain, city-scope unit, ownership and area with
-- an alarm, and item.
WITH g AS (SELECT * FROM (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half'), ('year')) AS v(grain)),
c_reg AS (SELECT DISTINCT asset_id, city_id AS src, CASE WHEN ownership_code = '05' THEN '2' ELSE '1' END AS class_value, CASE WHEN rural_flag = '1' THEN '3' ELSE '2' END AS area FROM {{_transformer_assets}} WHERE rural_flag IS NOT NULL),
c_au0 AS (
  SELECT asset_id, src AS unit_id, class_value, area FROM c_reg WHERE src IS NOT NULL
  UNION
  SELECT r.asset_id, o.parent_id, r.class_value, r.area FROM c_reg r JOIN org_units o ON o.unit_id = r.src
  WHERE o.parent_id IS NOT NULL
),
c_au AS (SELECT c_au0.*, o.unit_name, o.unit_level FROM c_au0 JOIN org_units o ON o.unit_id = c_au0.unit_id),
c_lk AS (SELECT DISTINCT asset_id, metering_id FROM meter_links
       WHERE asset_kind = 'transformer' AND metering_id IS NOT NULL AND asset_id IN (SELECT asset_id FROM c_au)),
c_reg_pop AS (SELECT unit_id, unit_name, unit_level, class_value, area, count(DISTINCT asset_id) AS registered FROM c_au GROUP BY ALL),
c_map_pop AS (SELECT c_au.unit_id, c_au.class_value, c_au.area, count(DISTINCT c_lk.metering_id) AS mapped
            FROM c_au JOIN c_lk USING (asset_id) GROUP BY ALL),
c_pops AS (SELECT r.*, coalesce(m.mapped, 0) AS mapped FROM c_reg_pop r LEFT JOIN c_map_pop m
         ON m.unit_id = r.unit_id AND m.class_value IS NOT DISTINCT FROM r.class_value AND m.area = r.area),
w_reg AS (SELECT DISTINCT asset_id, crew_id AS src, CASE WHEN ownership_code = '05' THEN '2' ELSE '1' END AS class_value, CASE WHEN rural_flag = '1' THEN '3' ELSE '2' END AS area FROM {{_transformer_assets}} WHERE rural_flag IS NOT NULL),
w_au0 AS (
  SELECT asset_id, src AS unit_id, class_value, area FROM w_reg WHERE src IS NOT NULL
  UNION
  SELECT r.asset_id, o.parent_id, r.class_value, r.area FROM w_reg r JOIN org_units o ON o.unit_id = r.src
  WHERE o.parent_id IS NOT NULL
),
w_au AS (SELECT w_au0.*, o.unit_name, o.unit_level FROM w_au0 JOIN org_units o ON o.unit_id = w_au0.unit_id),
w_lk AS (SELECT DISTINCT asset_id, metering_id FROM meter_links
       WHERE asset_kind = 'transformer' AND metering_id IS NOT NULL AND asset_id IN (SELECT asset_id FROM w_au)),
w_reg_pop AS (SELECT unit_id, unit_name, unit_level, class_value, area, count(DISTINCT asset_id) AS registered FROM w_au GROUP BY ALL),
w_map_pop AS (SELECT w_au.unit_id, w_au.class_value, w_au.area, count(DISTINCT w_lk.metering_id) AS mapped
            FROM w_au JOIN w_lk USING (asset_id) GROUP BY ALL),
w_pops AS (SELECT r.*, coalesce(m.mapped, 0) AS mapped FROM w_reg_pop r LEFT JOIN w_map_pop m
         ON m.unit_id = r.unit_id AND m.class_value IS NOT DISTINCT FROM r.class_value AND m.area = r.area),
regs AS (SELECT 'city' AS scope, unit_id, class_value, area, registered FROM c_pops
         UNION ALL SELECT 'crew', unit_id, class_value, area, registered FROM w_pops),
cl AS (
  SELECT DISTINCT g.grain, PKEY(a.alarm_date, g.grain) AS pk, a.* FROM alarms a CROSS JOIN g
  WHERE a.asset_kind = 'transformer' AND a.alarm_date = a.dt
),
tg AS (
  SELECT cl.*, (SELECT min(unit_id) FROM org_units WHERE unit_level = '3') AS t_unit, '3' AS t_level, 'city' AS t_scope FROM cl
  UNION ALL
  SELECT cl.*, CASE WHEN cl.unit_id IS NOT NULL THEN o.parent_id END, '4', 'city' FROM cl LEFT JOIN org_units o ON o.unit_id = cl.unit_id
  UNION ALL
  SELECT cl.*, cl.unit_id, '5', 'crew' FROM cl
),
t2 AS (SELECT * FROM tg WHERE t_unit IS NOT NULL),
grp AS (SELECT DISTINCT grain, pk, t_unit, t_level, t_scope, ownership, area FROM t2),
it AS (
  SELECT t2.*, x.item FROM t2,
  UNNEST([CASE WHEN code IN ('00110','00111','00112','00115','00116','00118','00130','00131','00132','00133','00134','00135','00139','0013A') THEN code END, CASE WHEN code IN ('00110','00111','00118') THEN 'voltage' END,
          CASE WHEN code IN ('00130','00131','00132','00133','00134','00135','00136','00137','00138','00139','0013A') THEN 'load' END]) AS x(item)
  WHERE x.item IS NOT NULL
),
st AS (
  SELECT grain, pk, t_unit, t_level, t_scope, ownership, area, item, count(DISTINCT asset_id) AS affected,
    sum(occurrences) AS occ, sum(duration) AS dur
  FROM it GROUP BY ALL
),
sp AS (SELECT grp.*, i.item FROM grp CROSS JOIN UNNEST(['00110','00111','00112','00115','00116','00118','00130','00131','00132','00133','00134','00135','00139','0013A','voltage','load']) AS i(item))
SELECT sp.grain, sp.pk AS period_key, sp.t_unit AS unit_id, o.unit_name, sp.t_level AS unit_level, sp.ownership,
  sp.area, sp.item, r.registered, coalesce(st.affected, 0) AS affected,
  CAST(CASE WHEN r.registered IS NOT NULL AND r.registered <> 0 THEN ((coalesce(st.affected, 0)) * 20000 + r.registered) // (2 * r.registered) / 100.0 END AS DECIMAL(10,2)) AS share,
  CASE WHEN sp.item IN ('00110','00111','00112','00115','00116','00118','00130','00131','00132','00133','00134','00135','00139','0013A') THEN st.occ END AS occurrences,
  CASE WHEN sp.item IN ('00110','00111','00112','00115','00116','00118','00130','00131','00132','00133','00134','00135','00139','0013A') THEN st.dur END AS duration
FROM sp
LEFT JOIN st ON st.grain = sp.grain AND st.pk = sp.pk AND st.t_unit = sp.t_unit AND st.t_level = sp.t_level
  AND st.t_scope = sp.t_scope AND st.ownership IS NOT DISTINCT FROM sp.ownership AND st.area IS NOT DISTINCT FROM sp.area
  AND st.item = sp.item
LEFT JOIN regs r ON r.scope = sp.t_scope AND r.unit_id = sp.t_unit AND r.class_value IS NOT DISTINCT FROM sp.ownership
  AND r.area IS NOT DISTINCT FROM sp.area
LEFT JOIN org_units o ON o.unit_id = sp.t_unit
