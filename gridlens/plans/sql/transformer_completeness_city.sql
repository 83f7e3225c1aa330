-- Transformer telemetry completeness per day, city-scope unit, ownership and area, for every
-- day from the first to the last reading day.
WITH b AS (SELECT min(dt) AS lo, max(dt) AS hi FROM transformer_readings),
days AS (SELECT CAST(d AS DATE) AS day FROM b, generate_series(lo, hi, INTERVAL 1 DAY) AS s(d)),
fr AS (SELECT * FROM transformer_readings),
reg AS (SELECT DISTINCT asset_id, city_id AS src, CASE WHEN ownership_code = '05' THEN '2' ELSE '1' END AS class_value, CASE WHEN rural_flag = '1' THEN '3' ELSE '2' END AS area FROM {{_transformer_assets}} WHERE rural_flag IS NOT NULL),
au0 AS (
  SELECT asset_id, src AS unit_id, class_value, area FROM reg WHERE src IS NOT NULL
  UNION
  SELECT r.asset_id, o.parent_id, r.class_value, r.area FROM reg r JOIN org_units o ON o.unit_id = r.src
  WHERE o.parent_id IS NOT NULL
),
au AS (SELECT au0.*, o.unit_name, o.unit_level FROM au0 JOIN org_units o ON o.unit_id = au0.unit_id),
lk AS (SELECT DISTINCT asset_id, metering_id FROM meter_links
       WHERE asset_kind = 'transformer' AND metering_id IS NOT NULL AND asset_id IN (SELECT asset_id FROM au)),
reg_pop AS (SELECT unit_id, unit_name, unit_level, class_value, area, count(DISTINCT asset_id) AS registered FROM au GROUP BY ALL),
map_pop AS (SELECT au.unit_id, au.class_value, au.area, count(DISTINCT lk.metering_id) AS mapped
            FROM au JOIN lk USING (asset_id) GROUP BY ALL),
pops AS (SELECT r.*, coalesce(m.mapped, 0) AS mapped FROM reg_pop r LEFT JOIN map_pop m
         ON m.unit_id = r.unit_id AND m.class_value IS NOT DISTINCT FROM r.class_value AND m.area = r.area),
dev AS (SELECT metering_id AS device_id, dt AS ps, count(ua) AS n_ua, count(ub) AS n_ub, count(uc) AS n_uc, count(ia) AS n_ia, count(ib) AS n_ib, count(ic) AS n_ic, count(p) AS n_p, count(q) AS n_q FROM fr GROUP BY ALL),
dm AS (SELECT asset_id, metering_id AS device_id FROM lk),
grp AS (SELECT d.*, dm.asset_id, au.unit_id, au.class_value, au.area FROM dev d JOIN dm USING (device_id) JOIN au USING (asset_id)),
gdev AS (SELECT ps, unit_id, class_value, area, device_id, max(n_ua) AS n_ua, max(n_ub) AS n_ub, max(n_uc) AS n_uc, max(n_ia) AS n_ia, max(n_ib) AS n_ib, max(n_ic) AS n_ic, max(n_p) AS n_p, max(n_q) AS n_q FROM grp GROUP BY ALL),
coll AS (SELECT ps, unit_id, class_value, area, count(*) FILTER (WHERE n_ua > 0) AS d_ua, sum(n_ua) AS s_ua, count(*) FILTER (WHERE n_ub > 0) AS d_ub, sum(n_ub) AS s_ub, count(*) FILTER (WHERE n_uc > 0) AS d_uc, sum(n_uc) AS s_uc, count(*) FILTER (WHERE n_ia > 0) AS d_ia, sum(n_ia) AS s_ia, count(*) FILTER (WHERE n_ib > 0) AS d_ib, sum(n_ib) AS s_ib, count(*) FILTER (WHERE n_ic > 0) AS d_ic, sum(n_ic) AS s_ic, count(*) FILTER (WHERE n_p > 0) AS d_p, sum(n_p) AS s_p, count(*) FILTER (WHERE n_q > 0) AS d_q, sum(n_q) AS s_q FROM gdev GROUP BY ALL),
rep AS (SELECT ps, unit_id, class_value, area, count(DISTINCT asset_id) AS reporting FROM grp GROUP BY ALL),
sp AS (SELECT p.*, d.day FROM pops p CROSS JOIN days d),
j AS (
  SELECT sp.*, coalesce(r.reporting, 0) AS reporting, c.* EXCLUDE (ps, unit_id, class_value, area)
  FROM sp
  LEFT JOIN coll c ON c.ps = sp.day AND c.unit_id = sp.unit_id AND c.class_value IS NOT DISTINCT FROM sp.class_value AND c.area = sp.area
  LEFT JOIN rep r ON r.ps = sp.day AND r.unit_id = sp.unit_id AND r.class_value IS NOT DISTINCT FROM sp.class_value AND r.area = sp.area
),
u AS (SELECT j.*, x.ch FROM j, UNNEST([{'channel': 'ua', 'd': coalesce(j.d_ua, 0), 's': coalesce(j.s_ua, 0)}, {'channel': 'ub', 'd': coalesce(j.d_ub, 0), 's': coalesce(j.s_ub, 0)}, {'channel': 'uc', 'd': coalesce(j.d_uc, 0), 's': coalesce(j.s_uc, 0)}, {'channel': 'ia', 'd': coalesce(j.d_ia, 0), 's': coalesce(j.s_ia, 0)}, {'channel': 'ib', 'd': coalesce(j.d_ib, 0), 's': coalesce(j.s_ib, 0)}, {'channel': 'ic', 'd': coalesce(j.d_ic, 0), 's': coalesce(j.s_ic, 0)}, {'channel': 'pf', 'd': 0, 's': 0}, {'channel': 'p', 'd': coalesce(j.d_p, 0), 's': coalesce(j.s_p, 0)}, {'channel': 'q', 'd': coalesce(j.d_q, 0), 's': coalesce(j.s_q, 0)}]) AS x(ch))
SELECT day, strftime(day, '%Y%m%d') AS period_key, unit_id, unit_name, unit_level, class_value AS ownership, area,
  ch.channel AS channel, registered, mapped, reporting, 96 * mapped AS expected,
  ch.d AS collected_devices, ch.s AS collected_samples
FROM u
