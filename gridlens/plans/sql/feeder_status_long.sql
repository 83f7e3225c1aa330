-- Feeder status of quarters, halves and years merged from month rows.
WITH monthly AS (WITH daily AS (WITH bounds AS (SELECT min(dt) AS lo, max(dt) AS hi FROM feeder_readings),
days AS (SELECT CAST(d AS DATE) AS day FROM bounds, generate_series(least(CAST(date_trunc('week', lo) AS DATE), CAST(date_trunc('year', lo) AS DATE)), greatest(CAST(date_trunc('week', hi) AS DATE) + 6, CAST(date_trunc('year', hi) + INTERVAL 1 YEAR AS DATE) - 1), INTERVAL 1 DAY) AS g(d)),
prof AS (
  SELECT DISTINCT f.asset_id, f.city_id, f.crew_id, o.unit_name AS crew_name, f.rural_flag, f.line_type, f.rating
  FROM feeders f JOIN org_units o ON o.unit_id = f.crew_id
),
r AS (
  SELECT asset_id, dt AS day, ts, uab AS ua, ubc AS ub, uca AS uc, ia, ib, ic, p, q, sqrt(p * p + q * q) AS s,
         1.0 AS multiplier
  FROM feeder_readings
),
a AS (SELECT asset_id, day,
    min(CASE WHEN p IS NOT NULL THEN {'k': -p, 't': ts} END) AS hp,
    min(CASE WHEN p IS NOT NULL THEN {'k': p, 't': ts} END) AS lp,
    min(CASE WHEN ua IS NOT NULL THEN {'k': -ua, 't': ts} END) AS hua,
    min(CASE WHEN ua IS NOT NULL THEN {'k': ua, 't': ts} END) AS lua,
    min(CASE WHEN ub IS NOT NULL THEN {'k': -ub, 't': ts} END) AS hub,
    min(CASE WHEN ub IS NOT NULL THEN {'k': ub, 't': ts} END) AS lub,
    min(CASE WHEN uc IS NOT NULL THEN {'k': -uc, 't': ts} END) AS huc,
    min(CASE WHEN uc IS NOT NULL THEN {'k': uc, 't': ts} END) AS luc,
    min(CASE WHEN ia IS NOT NULL THEN {'k': -ia, 't': ts} END) AS hia,
    min(CASE WHEN ia IS NOT NULL THEN {'k': ia, 't': ts} END) AS lia,
    min(CASE WHEN ib IS NOT NULL THEN {'k': -ib, 't': ts} END) AS hib,
    min(CASE WHEN ib IS NOT NULL THEN {'k': ib, 't': ts} END) AS lib,
    min(CASE WHEN ic IS NOT NULL THEN {'k': -ic, 't': ts} END) AS hic,
    min(CASE WHEN ic IS NOT NULL THEN {'k': ic, 't': ts} END) AS lic,
    min(CASE WHEN s IS NOT NULL THEN {'k': -s, 't': ts, 'pn': p IS NULL, 'p': p, 'qn': q IS NULL, 'q': q, 'mn': multiplier IS NULL, 'm': multiplier} END) AS hs,
    CASE WHEN count(p) = count(*) THEN avg(p) END AS mean_p,
    count(*) AS n,
    count(ua) AS samples_ua,
    count(ub) AS samples_ub,
    count(uc) AS samples_uc,
    count(ia) AS samples_ia,
    count(ib) AS samples_ib,
    count(ic) AS samples_ic,
    count(p) AS samples_p,
    count(q) AS samples_q
  FROM r GROUP BY asset_id, day)
SELECT pr.asset_id, d.day, strftime(d.day, '%Y%m%d') AS period_key, pr.city_id, pr.crew_id, pr.crew_name,
  pr.rural_flag, pr.line_type, pr.rating,
  -a.hp.k AS max_p, a.hp.t AS max_p_at, a.lp.k AS min_p, a.lp.t AS min_p_at,
  sqrt(a.hs.p * a.hs.p + a.hs.q * a.hs.q) AS max_s, a.hs.t AS max_s_at, CAST(NULL AS DOUBLE) AS min_pf, CAST(NULL AS TIMESTAMP) AS min_pf_at,
  -a.hua.k AS max_ua, a.hua.t AS max_ua_at, a.lua.k AS min_ua, a.lua.t AS min_ua_at,
  -a.hub.k AS max_ub, a.hub.t AS max_ub_at, a.lub.k AS min_ub, a.lub.t AS min_ub_at,
  -a.huc.k AS max_uc, a.huc.t AS max_uc_at, a.luc.k AS min_uc, a.luc.t AS min_uc_at,
  -a.hia.k AS max_ia, a.hia.t AS max_ia_at, a.lia.k AS min_ia, a.lia.t AS min_ia_at,
  -a.hib.k AS max_ib, a.hib.t AS max_ib_at, a.lib.k AS min_ib, a.lib.t AS min_ib_at,
  -a.hic.k AS max_ic, a.hic.t AS max_ic_at, a.lic.k AS min_ic, a.lic.t AS min_ic_at,
  a.mean_p, CASE WHEN -a.hp.k <> 0 THEN a.mean_p / (-a.hp.k) END AS load_factor,
  CASE WHEN pr.rating <> 0 THEN (-a.hs.k) * a.hs.m * 100.0 / pr.rating END AS load_rate,
  CASE WHEN a.n IS NOT NULL THEN 96 END AS expected_samples,
  a.samples_ua, a.samples_ub, a.samples_uc, a.samples_ia, a.samples_ib, a.samples_ic,
  CASE WHEN a.n IS NOT NULL THEN 0 END AS samples_pf, a.samples_p, a.samples_q
FROM prof pr CROSS JOIN days d
LEFT JOIN a ON a.asset_id = pr.asset_id AND a.day = d.day),
mx AS (SELECT min(dt) AS lo, max(dt) AS hi FROM feeder_readings),
g AS (SELECT * FROM (VALUES ('month')) AS v(grain)),
s0 AS (SELECT d.* EXCLUDE (period_key), g.grain, PKEY(d.day, g.grain) AS period_key, PSTART(d.day, g.grain) AS period_start,
         PSTART(mx.lo, g.grain) AS first_start, mx.hi AS last_day
       FROM daily d CROSS JOIN g CROSS JOIN mx),
s AS (SELECT * FROM s0),
m AS (SELECT asset_id, grain, period_key, period_start,
    min(CASE WHEN max_p IS NOT NULL THEN {'k': -max_p, 't': max_p_at} END) AS hp,
    min(CASE WHEN min_p IS NOT NULL THEN {'k': min_p, 't': min_p_at} END) AS lp,
    min(CASE WHEN max_ua IS NOT NULL THEN {'k': -max_ua, 't': max_ua_at} END) AS hua,
    min(CASE WHEN min_ua IS NOT NULL THEN {'k': min_ua, 't': min_ua_at} END) AS lua,
    min(CASE WHEN max_ub IS NOT NULL THEN {'k': -max_ub, 't': max_ub_at} END) AS hub,
    min(CASE WHEN min_ub IS NOT NULL THEN {'k': min_ub, 't': min_ub_at} END) AS lub,
    min(CASE WHEN max_uc IS NOT NULL THEN {'k': -max_uc, 't': max_uc_at} END) AS huc,
    min(CASE WHEN min_uc IS NOT NULL THEN {'k': min_uc, 't': min_uc_at} END) AS luc,
    min(CASE WHEN max_ia IS NOT NULL THEN {'k': -max_ia, 't': max_ia_at} END) AS hia,
    min(CASE WHEN min_ia IS NOT NULL THEN {'k': min_ia, 't': min_ia_at} END) AS lia,
    min(CASE WHEN max_ib IS NOT NULL THEN {'k': -max_ib, 't': max_ib_at} END) AS hib,
    min(CASE WHEN min_ib IS NOT NULL THEN {'k': min_ib, 't': min_ib_at} END) AS lib,
    min(CASE WHEN max_ic IS NOT NULL THEN {'k': -max_ic, 't': max_ic_at} END) AS hic,
    min(CASE WHEN min_ic IS NOT NULL THEN {'k': min_ic, 't': min_ic_at} END) AS lic,
    min(CASE WHEN max_s IS NOT NULL THEN {'k': -max_s, 't': max_s_at} END) AS hs,
    CASE WHEN count(mean_p) = count(*) THEN avg(mean_p) END AS mean_p,
    max(load_rate) AS load_rate,
    CASE WHEN count(expected_samples) = count(*) THEN sum(expected_samples) END AS expected_samples,
    CASE WHEN count(samples_ua) = count(*) THEN sum(samples_ua) END AS samples_ua,
    CASE WHEN count(samples_ub) = count(*) THEN sum(samples_ub) END AS samples_ub,
    CASE WHEN count(samples_uc) = count(*) THEN sum(samples_uc) END AS samples_uc,
    CASE WHEN count(samples_ia) = count(*) THEN sum(samples_ia) END AS samples_ia,
    CASE WHEN count(samples_ib) = count(*) THEN sum(samples_ib) END AS samples_ib,
    CASE WHEN count(samples_ic) = count(*) THEN sum(samples_ic) END AS samples_ic,
    CASE WHEN count(samples_pf) = count(*) THEN sum(samples_pf) END AS samples_pf,
    CASE WHEN count(samples_p) = count(*) THEN sum(samples_p) END AS samples_p,
    CASE WHEN count(samples_q) = count(*) THEN sum(samples_q) END AS samples_q,
    arg_max(city_id, day) AS city_id,
    arg_max(crew_id, day) AS crew_id,
    arg_max(crew_name, day) AS crew_name,
    arg_max(rural_flag, day) AS rural_flag,
    arg_max(line_type, day) AS line_type,
    arg_max(rating, day) AS rating
  FROM s GROUP BY asset_id, grain, period_key, period_start)
SELECT asset_id, grain, period_key, period_start, city_id, crew_id, crew_name, rural_flag, line_type, rating, -hp.k AS max_p, hp.t AS max_p_at, lp.k AS min_p, lp.t AS min_p_at, -hs.k AS max_s, hs.t AS max_s_at, CAST(NULL AS DOUBLE) AS min_pf, CAST(NULL AS TIMESTAMP) AS min_pf_at, -hua.k AS max_ua, hua.t AS max_ua_at, lua.k AS min_ua, lua.t AS min_ua_at, -hub.k AS max_ub, hub.t AS max_ub_at, lub.k AS min_ub, lub.t AS min_ub_at, -huc.k AS max_uc, huc.t AS max_uc_at, luc.k AS min_uc, luc.t AS min_uc_at, -hia.k AS max_ia, hia.t AS max_ia_at, lia.k AS min_ia, lia.t AS min_ia_at, -hib.k AS max_ib, hib.t AS max_ib_at, lib.k AS min_ib, lib.t AS min_ib_at, -hic.k AS max_ic, hic.t AS max_ic_at, lic.k AS min_ic, lic.t AS min_ic_at, mean_p, CASE WHEN -hp.k <> 0 THEN mean_p / (-hp.k) END AS load_factor, load_rate, expected_samples, samples_ua, samples_ub, samples_uc, samples_ia, samples_ib, samples_ic, samples_pf, samples_p, samples_q FROM m),
mx AS (SELECT min(dt) AS lo, max(dt) AS hi FROM feeder_readings),
g AS (SELECT * FROM (VALUES ('quarter'), ('half'), ('year')) AS v(grain)),
s0 AS (SELECT x.* EXCLUDE (grain, period_key, period_start), x.period_start AS month_start, g.grain,
         PKEY(x.period_start, g.grain) AS period_key, PSTART(x.period_start, g.grain) AS period_start,
         PSTART(mx.lo, g.grain) AS first_start, mx.hi AS last_day
       FROM monthly x CROSS JOIN g CROSS JOIN mx),
s AS (SELECT * FROM s0 WHERE period_start >= first_start AND period_start <= last_day),
m AS (SELECT asset_id, grain, period_key, period_start,
    min(CASE WHEN max_p IS NOT NULL THEN {'k': -max_p, 't': max_p_at} END) AS hp,
    min(CASE WHEN min_p IS NOT NULL THEN {'k': min_p, 't': min_p_at} END) AS lp,
    min(CASE WHEN max_ua IS NOT NULL THEN {'k': -max_ua, 't': max_ua_at} END) AS hua,
    min(CASE WHEN min_ua IS NOT NULL THEN {'k': min_ua, 't': min_ua_at} END) AS lua,
    min(CASE WHEN max_ub IS NOT NULL THEN {'k': -max_ub, 't': max_ub_at} END) AS hub,
    min(CASE WHEN min_ub IS NOT NULL THEN {'k': min_ub, 't': min_ub_at} END) AS lub,
    min(CASE WHEN max_uc IS NOT NULL THEN {'k': -max_uc, 't': max_uc_at} END) AS huc,
    min(CASE WHEN min_uc IS NOT NULL THEN {'k': min_uc, 't': min_uc_at} END) AS luc,
    min(CASE WHEN max_ia IS NOT NULL THEN {'k': -max_ia, 't': max_ia_at} END) AS hia,
    min(CASE WHEN min_ia IS NOT NULL THEN {'k': min_ia, 't': min_ia_at} END) AS lia,
    min(CASE WHEN max_ib IS NOT NULL THEN {'k': -max_ib, 't': max_ib_at} END) AS hib,
    min(CASE WHEN min_ib IS NOT NULL THEN {'k': min_ib, 't': min_ib_at} END) AS lib,
    min(CASE WHEN max_ic IS NOT NULL THEN {'k': -max_ic, 't': max_ic_at} END) AS hic,
    min(CASE WHEN min_ic IS NOT NULL THEN {'k': min_ic, 't': min_ic_at} END) AS lic,
    min(CASE WHEN max_s IS NOT NULL THEN {'k': -max_s, 't': max_s_at} END) AS hs,
    CASE WHEN count(mean_p) = count(*) THEN avg(mean_p) END AS mean_p,
    max(load_rate) AS load_rate,
    CASE WHEN count(expected_samples) = count(*) THEN sum(expected_samples) END AS expected_samples,
    CASE WHEN count(samples_ua) = count(*) THEN sum(samples_ua) END AS samples_ua,
    CASE WHEN count(samples_ub) = count(*) THEN sum(samples_ub) END AS samples_ub,
    CASE WHEN count(samples_uc) = count(*) THEN sum(samples_uc) END AS samples_uc,
    CASE WHEN count(samples_ia) = count(*) THEN sum(samples_ia) END AS samples_ia,
    CASE WHEN count(samples_ib) = count(*) THEN sum(samples_ib) END AS samples_ib,
    CASE WHEN count(samples_ic) = count(*) THEN sum(samples_ic) END AS samples_ic,
    CASE WHEN count(samples_pf) = count(*) THEN sum(samples_pf) END AS samples_pf,
    CASE WHEN count(samples_p) = count(*) THEN sum(samples_p) END AS samples_p,
    CASE WHEN count(samples_q) = count(*) THEN sum(samples_q) END AS samples_q,
    arg_max(city_id, month_start) AS city_id,
    arg_max(crew_id, month_start) AS crew_id,
    arg_max(crew_name, month_start) AS crew_name,
    arg_max(rural_flag, month_start) AS rural_flag,
    arg_max(line_type, month_start) AS line_type,
    arg_max(rating, month_start) AS rating
  FROM s GROUP BY asset_id, grain, period_key, period_start)
SELECT asset_id, grain, period_key, period_start, city_id, crew_id, crew_name, rural_flag, line_type, rating, -hp.k AS max_p, hp.t AS max_p_at, lp.k AS min_p, lp.t AS min_p_at, -hs.k AS max_s, hs.t AS max_s_at, CAST(NULL AS DOUBLE) AS min_pf, CAST(NULL AS TIMESTAMP) AS min_pf_at, -hua.k AS max_ua, hua.t AS max_ua_at, lua.k AS min_ua, lua.t AS min_ua_at, -hub.k AS max_ub, hub.t AS max_ub_at, lub.k AS min_ub, lub.t AS min_ub_at, -huc.k AS max_uc, huc.t AS max_uc_at, luc.k AS min_uc, luc.t AS min_uc_at, -hia.k AS max_ia, hia.t AS max_ia_at, lia.k AS min_ia, lia.t AS min_ia_at, -hib.k AS max_ib, hib.t AS max_ib_at, lib.k AS min_ib, lib.t AS min_ib_at, -hic.k AS max_ic, hic.t AS max_ic_at, lic.k AS min_ic, lic.t AS min_ic_at, mean_p, CASE WHEN -hp.k <> 0 THEN mean_p / (-hp.k) END AS load_factor, load_rate, expected_samples, samples_ua, samples_ub, samples_uc, samples_ia, samples_ib, samples_ic, samples_pf, samples_p, samples_q FROM m