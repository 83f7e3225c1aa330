-- Feeder alarm summary per period of every grain, city-scope unit, line type, area and item.
WITH g AS (SELECT * FROM (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half'), ('year')) AS v(grain)),
b AS (SELECT least(min(dt), min(alarm_date)) AS lo, greatest(max(dt), max(alarm_date)) AS hi FROM alarms),
days AS (SELECT CAST(d AS DATE) AS day FROM b, generate_series(lo, hi, INTERVAL 1 DAY) AS s(d)),
periods AS (SELECT DISTINCT g.grain, PSTART(day, g.grain) AS ps FROM days CROSS JOIN g),
reg AS (SELECT DISTINCT asset_id, city_id AS src, line_type AS class_value, CASE WHEN rural_flag = '1' THEN '3' ELSE '2' END AS area FROM feeders WHERE rural_flag IS NOT NULL),
au0 AS (
  SELECT asset_id, src AS unit_id, class_value, area FROM reg WHERE src IS NOT NULL
  UNION
  SELECT r.asset_id, o.parent_id, r.class_value, r.area FROM reg r JOIN org_units o ON o.unit_id = r.src
  WHERE o.parent_id IS NOT NULL
),
au AS (SELECT au0.*, o.unit_name, o.unit_level FROM au0 LEFT JOIN org_units o ON o.unit_id = au0.unit_id),
lk AS (SELECT DISTINCT asset_id, metering_id FROM meter_links
       WHERE asset_kind = 'feeder' AND metering_id IS NOT NULL AND asset_id IN (SELECT asset_id FROM au)),
reg_pop AS (SELECT unit_id, unit_name, unit_level, class_value, area, count(DISTINCT asset_id) AS registered FROM au GROUP BY ALL),
map_pop AS (SELECT au.unit_id, au.class_value, au.area, count(DISTINCT lk.metering_id) AS mapped
            FROM au JOIN lk USING (asset_id) GROUP BY ALL),
pops AS (SELECT r.*, coalesce(m.mapped, 0) AS mapped FROM reg_pop r LEFT JOIN map_pop m
         ON m.unit_id = r.unit_id AND m.class_value IS NOT DISTINCT FROM r.class_value AND m.area = r.area),
rp AS (SELECT DISTINCT r.asset_id, g.grain, PSTART(r.dt, g.grain) AS ps FROM feeder_readings r CROSS JOIN g),
rep AS (SELECT rp.grain, rp.ps, au.unit_id, au.class_value, au.area, count(DISTINCT rp.asset_id) AS reporting
        FROM rp JOIN au USING (asset_id) GROUP BY ALL),
cl AS (
  SELECT DISTINCT g.grain, PSTART(a.alarm_date, g.grain) AS ps, a.* FROM alarms a CROSS JOIN g
  WHERE a.asset_kind = 'feeder' AND PSTART(a.alarm_date, g.grain) = PSTART(a.dt, g.grain)
),
it AS (
  SELECT cl.grain, cl.ps, cl.asset_id, cl.occurrences, cl.duration, x.item FROM cl,
  UNNEST([CASE WHEN code IN ('00110','00111','00112','00115','00116','00118','00130','00131','00132','00133','00134','00135','00139','0013A') THEN code END, CASE WHEN code IN ('00110','00111','00118') THEN 'voltage' END,
          CASE WHEN code IN ('00130','00131','00132','00133','00134','00135','00136','00137','00138','00139','0013A') THEN 'load' END,
          CASE WHEN code IN ('00130','00131','00132','00133','00134','00135','00136','00137','00138','00139','0013A') AND severity IN ('1','2','3','4') THEN 'load_' || severity END]) AS x(item)
  WHERE x.item IS NOT NULL
),
pa AS (SELECT grain, ps, asset_id, item, sum(occurrences) AS occ, sum(duration) AS dur FROM it GROUP BY ALL),
st AS (SELECT pa.grain, pa.ps, au.unit_id, au.class_value, au.area, pa.item, count(*) AS affected,
         sum(pa.occ) AS occ, sum(pa.dur) AS dur
       FROM pa JOIN au USING (asset_id) GROUP BY ALL),
sp AS (SELECT p.*, pr.grain, pr.ps, i.item FROM pops p CROSS JOIN periods pr CROSS JOIN UNNEST(['00110','00111','00112','00115','00116','00118','00130','00131','00132','00133','00134','00135','00139','0013A','voltage','load','load_1','load_2','load_3','load_4']) AS i(item))
SELECT sp.grain, PKEY(sp.ps, sp.grain) AS period_key, sp.unit_id, sp.unit_name, sp.unit_level,
  sp.class_value AS line_type, sp.area, sp.item, sp.registered, sp.mapped, coalesce(rep.reporting, 0) AS reporting,
  coalesce(st.affected, 0) AS affected, CAST(CASE WHEN sp.registered IS NOT NULL AND sp.registered <> 0 THEN ((coalesce(st.affected, 0)) * 20000 + sp.registered) // (2 * sp.registered) / 100.0 END AS DECIMAL(10,2)) AS share,
  CASE WHEN sp.item IN ('00110','00111','00112','00115','00116','00118','00130','00131','00132','00133','00134','00135','00139','0013A') THEN st.occ END AS occurrences,
  CASE WHEN sp.item IN ('00110','00111','00112','00115','00116','00118','00130','00131','00132','00133','00134','00135','00139','0013A') THEN st.dur END AS duration
FROM sp
LEFT JOIN rep ON rep.grain = sp.grain AND rep.ps = sp.ps AND rep.unit_id = sp.unit_id
  AND rep.class_value IS NOT DISTINCT FROM sp.class_value AND rep.area = sp.area
LEFT JOIN st ON st.grain = sp.grain AND st.ps = sp.ps AND st.unit_id = sp.unit_id
  AND st.class_value IS NOT DISTINCT FROM sp.class_value AND st.area = sp.area AND st.item = sp.item
