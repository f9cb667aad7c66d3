"""Reference SQL (DuckDB dialect) stating what the jobs for effect studies return."""

from __future__ import annotations

from coastharm.jobs.assessment_sql import SPECIES_CASE
from coastharm.jobs.reference_sql import (
    _SERIES,
    _UNIT_ROWS,
    COVARIATES,
    FACTORS_LONG,
    HARMONIZED_LONG_SQL,
    HARMONIZED_WIDE_SQL,
    IN_SCOPE,
    LATEST_FEATURES_SQL,
    PURPOSE_KEPT,
    STAGED,
    UNIT_CASE,
)

SPECIMEN_PROFILES_SQL = f"""
WITH latest AS ({LATEST_FEATURES_SQL}),
h AS (SELECT * FROM ({HARMONIZED_LONG_SQL.replace("analysis_results", "latest")}) x
      WHERE specimen_ID IS NOT NULL AND unit IS NOT NULL AND NOT isnan(value)),
c AS (SELECT specimen_ID, contaminant, organ, unit, median(value) AS value, bool_or(is_censored) AS is_censored FROM h GROUP BY ALL),
cs AS (SELECT specimen_ID, list(struct_pack(contaminant, organ, unit, value, is_censored)
                                ORDER BY contaminant NULLS FIRST, organ NULLS FIRST, unit) AS contaminants FROM c GROUP BY ALL),
b AS (SELECT specimen_ID, contaminant AS name, median(value) AS value FROM ({STAGED.replace("analysis_results", "latest")}) s
      WHERE substance_group = 'Biological' GROUP BY ALL),
bs AS (SELECT specimen_ID, list(struct_pack(name, value) ORDER BY name NULLS FIRST) AS biology FROM b GROUP BY ALL),
o AS (SELECT specimen_ID,
             CASE WHEN count(DISTINCT station_code_SGU) = 1 THEN min(station_code_SGU) END AS station_code_SGU,
             CASE WHEN count(DISTINCT date) = 1 THEN min(date) END AS date,
             CASE WHEN count(DISTINCT species_EN) = 1 THEN min(species_EN) END AS species_EN,
             CASE WHEN count(DISTINCT sex) = 1 THEN min(sex) END AS sex
      FROM h GROUP BY specimen_ID)
SELECT o.*, coalesce(biology, []) AS biology, contaminants FROM o JOIN cs USING (specimen_ID) LEFT JOIN bs USING (specimen_ID)
"""

CONTAMINANT_CORRELATIONS_SQL = f"""
WITH l AS (
  SELECT {SPECIES_CASE} AS species_EN, organ, contaminant, unit, specimen_ID, median(value) AS level
  FROM ({_UNIT_ROWS}) u WHERE specimen_ID IS NOT NULL AND isfinite(value) GROUP BY ALL
), p AS (
  SELECT a.species_EN, a.organ, a.contaminant AS contaminant_1, a.unit AS unit_1, b.contaminant AS contaminant_2, b.unit AS unit_2,
         a.level AS x, b.level AS y
  FROM l a JOIN l b ON a.specimen_ID = b.specimen_ID AND a.species_EN = b.species_EN AND a.organ IS NOT DISTINCT FROM b.organ
                    AND a.contaminant < b.contaminant
), r AS (
  SELECT * EXCLUDE (x, y),
         rank() OVER (PARTITION BY species_EN, organ, contaminant_1, unit_1, contaminant_2, unit_2 ORDER BY x)
           + count(*) OVER (PARTITION BY species_EN, organ, contaminant_1, unit_1, contaminant_2, unit_2, x) / 2 AS rx,
         rank() OVER (PARTITION BY species_EN, organ, contaminant_1, unit_1, contaminant_2, unit_2 ORDER BY y)
           + count(*) OVER (PARTITION BY species_EN, organ, contaminant_1, unit_1, contaminant_2, unit_2, y) / 2 AS ry
  FROM p
)
SELECT species_EN, organ, contaminant_1, unit_1, contaminant_2, unit_2, count(*) AS specimens,
       CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN round(corr(rx, ry), 6) END AS rho
FROM r GROUP BY ALL HAVING count(*) >= 10
"""

STATION_POLLUTION_SCORE_SQL = f"""
WITH l AS (
  SELECT contaminant, {SPECIES_CASE} AS species_EN, organ, unit, station_code_SGU, median(value) AS level
  FROM ({_UNIT_ROWS}) u WHERE station_code_SGU IS NOT NULL GROUP BY ALL
), s AS (
  SELECT a.contaminant, a.species_EN, a.organ, a.unit, a.station_code_SGU,
         (count(*) FILTER (WHERE b.level < a.level) + 0.5 * (count(*) FILTER (WHERE b.level = a.level) - 1)) / (count(*) - 1) AS standing
  FROM l a JOIN l b ON a.contaminant = b.contaminant AND a.species_EN = b.species_EN AND a.organ IS NOT DISTINCT FROM b.organ AND a.unit = b.unit
  GROUP BY ALL HAVING count(*) >= 5
), c AS (SELECT station_code_SGU, contaminant, avg(standing) AS standing FROM s GROUP BY ALL)
SELECT station_code_SGU, count(*) AS contaminants, avg(standing) AS score FROM c GROUP BY station_code_SGU
"""

#: All but the probability, which DuckDB has no function for.
COASTWIDE_TREND_SQL = _SERIES + """,
k AS (SELECT am.*, s.n_years FROM am JOIN s ON s.station_code_SGU IS NOT DISTINCT FROM am.station_code_SGU AND s.contaminant = am.contaminant
                                      AND s.organ IS NOT DISTINCT FROM am.organ AND s.unit = am.unit),
t AS (SELECT station_code_SGU, contaminant, organ, unit, n_years, median_value, count(*) AS t FROM k GROUP BY ALL),
v AS (SELECT station_code_SGU, contaminant, organ, unit,
             (n_years * (n_years - 1) * (2 * n_years + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v
      FROM t GROUP BY station_code_SGU, contaminant, organ, unit, n_years),
q AS (SELECT p.contaminant, p.organ, p.unit, CAST(sum(sgn) AS BIGINT) AS s, median(slope) AS slope
      FROM p JOIN s ON s.station_code_SGU IS NOT DISTINCT FROM p.station_code_SGU AND s.contaminant = p.contaminant
                    AND s.organ IS NOT DISTINCT FROM p.organ AND s.unit = p.unit GROUP BY ALL),
w AS (SELECT contaminant, organ, unit, count(*) AS stations, sum(v) AS v FROM v GROUP BY ALL)
SELECT q.contaminant, q.organ, q.unit, w.stations, q.s,
       CASE WHEN q.s = 0 THEN 0.0 ELSE (q.s - sign(q.s)) / sqrt(w.v) END AS z, q.slope
FROM q JOIN w ON q.contaminant = w.contaminant AND q.organ IS NOT DISTINCT FROM w.organ AND q.unit = w.unit
"""

COMPARE_SOURCES_SQL = f"""
WITH r AS (
  SELECT 'city' AS source, contaminant, organ, unit, year, value FROM ({HARMONIZED_WIDE_SQL}) w
  UNION ALL
  SELECT 'regional', contaminant, organ, unit, year, value FROM ({HARMONIZED_LONG_SQL}) h
  WHERE species_EN = 'perch' AND substance_group NOT IN ('BFRs', 'PCBs')
  UNION ALL
  SELECT 'regional', contaminant, CASE organ WHEN 'LEVER' THEN 'Liver' WHEN 'MUSKEL' THEN 'Muscle' ELSE organ END,
         CASE WHEN unit = 'ng.g-1.ww-1' THEN 'ng.g-1.lw-1' ELSE unit END, year,
         CASE WHEN unit = 'ng.g-1.ww-1' THEN value / (fat_percentage / 100) ELSE value END
  FROM (SELECT s.*, c.fat_percentage, {UNIT_CASE} AS unit
        FROM ({STAGED}) s LEFT JOIN ({COVARIATES}) c ON s.sample_ID IS NOT DISTINCT FROM c.sample_ID
        WHERE substance_group IN ('BFRs', 'PCBs') AND art = 'Abborre') l
  WHERE unit IS DISTINCT FROM 'ng.g-1.ww-1' OR fat_percentage > 0
), n AS (
  SELECT source, contaminant, organ, year, regexp_replace(unit, '^[up]g', 'ng') AS unit,
         value * CASE unit[1] WHEN 'u' THEN 1000 WHEN 'p' THEN 0.001 ELSE 1 END AS value
  FROM r WHERE year IS NOT NULL AND unit IS NOT NULL AND NOT isnan(value)
)
SELECT *, CASE WHEN regional_median > 0 THEN city_median / regional_median END AS ratio
FROM (SELECT contaminant, organ, unit, year, count(*) FILTER (WHERE source = 'city') AS city_rows,
             count(*) FILTER (WHERE source = 'regional') AS regional_rows,
             median(value) FILTER (WHERE source = 'city') AS city_median,
             median(value) FILTER (WHERE source = 'regional') AS regional_median
      FROM n GROUP BY contaminant, organ, unit, year) m
"""

HARMONIZATION_LOSSES_SQL = f"""
WITH f AS (
  SELECT ntlkemiparameterid, provkodoriginal,
         CASE WHEN ({IN_SCOPE}) IS NOT TRUE THEN 'out_of_scope'
              WHEN NOT ({PURPOSE_KEPT}) THEN 'excluded_purpose'
              WHEN matvardetal IS NULL OR isnan(matvardetal) THEN 'missing_value'
              WHEN NOT EXISTS (SELECT 1 FROM substance_lookup l WHERE l.UNIK_PARAMETERKOD = a.ntlkemiparameterid) THEN 'unknown_code'
              WHEN EXISTS (SELECT 1 FROM substance_lookup l WHERE l.UNIK_PARAMETERKOD = a.ntlkemiparameterid AND l.substance_group = 'Biological')
                THEN 'biological'
              WHEN organ = 'MUSKEL'
                   AND EXISTS (SELECT 1 FROM substance_lookup l WHERE l.UNIK_PARAMETERKOD = a.ntlkemiparameterid AND l.substance_group = 'PFAS')
                   AND NOT EXISTS (SELECT 1 FROM substance_lookup l JOIN ({FACTORS_LONG}) t ON t.contaminant = l.contaminant
                                   WHERE l.UNIK_PARAMETERKOD = a.ntlkemiparameterid AND t.species_EN = {SPECIES_CASE.replace("art", "a.art")})
                THEN 'no_tissue_factor'
              ELSE 'kept' END AS outcome
  FROM analysis_results a
), c AS (SELECT ntlkemiparameterid, outcome, count(*) AS rows, count(DISTINCT provkodoriginal) AS specimens FROM f GROUP BY ALL)
SELECT *, rows / sum(rows) OVER (PARTITION BY ntlkemiparameterid) AS share FROM c
"""
