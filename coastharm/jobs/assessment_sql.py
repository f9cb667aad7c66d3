"""Reference SQL (DuckDB dialect) stating what the assessment jobs return."""

from __future__ import annotations

from coastharm.jobs.reference_sql import (
    COVARIATES,
    IN_SCOPE,
    MANN_KENDALL_SQL,
    PURPOSE_KEPT,
    STAGED,
    THEIL_SEN_SQL,
    UNIT_CASE,
    _reproject,
)

SITE_CASE = """CASE {} WHEN 'PaverkadMiljo' THEN 'Impacted' WHEN 'Ej_bedomd_okand' THEN 'Unknown'
    WHEN 'Bakgrund' THEN 'Reference' WHEN 'Punktkalla' THEN 'Point source'
    WHEN 'LokalBakgrund' THEN 'Impacted background' WHEN 'Industrihamn' THEN 'Industrial harbour' END"""

SPECIES_CASE = "CASE art WHEN 'Abborre' THEN 'perch' WHEN 'Tanglake' THEN 'eelpout' END"

LIPID_NORMALIZED_LONG_SQL = f"""
SELECT specimen_ID, sample_ID, contaminant_code_SGU, contaminant, organ, fat_percentage,
       CASE WHEN unit = 'ng.g-1.ww-1' THEN value / (fat_percentage / 100) ELSE value END AS value,
       CASE WHEN unit = 'ng.g-1.ww-1' THEN 'ng.g-1.lw-1' ELSE unit END AS unit,
       coalesce(matvstd IN ('q', 'b', 'Ja'), false) AS is_censored
FROM (SELECT s.*, c.fat_percentage, {UNIT_CASE} AS unit
      FROM ({STAGED}) s LEFT JOIN ({COVARIATES}) c ON s.sample_ID IS NOT DISTINCT FROM c.sample_ID
      WHERE substance_group IN ('BFRs', 'PCBs')) r
WHERE unit IS DISTINCT FROM 'ng.g-1.ww-1' OR fat_percentage > 0
"""

INDICATOR_PCB_SUMS_SQL = f"""
WITH r AS (
  SELECT *, value * CASE unit WHEN 'ng.g-1.lw-1' THEN 1 WHEN 'ug.g-1.lw-1' THEN 1000 WHEN 'pg.g-1.lw-1' THEN 0.001 END AS amount
  FROM ({LIPID_NORMALIZED_LONG_SQL}) l
  WHERE value > 0 AND specimen_ID IS NOT NULL AND contaminant IN ('CB28', 'CB52', 'CB101', 'CB118', 'CB138', 'CB153', 'CB180')
), g AS (
  SELECT specimen_ID, organ, contaminant, avg(amount) AS upper, avg(CASE WHEN is_censored THEN 0 ELSE amount END) AS lower,
         bool_or(is_censored) AS censored
  FROM r WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT specimen_ID, organ, CAST(count(*) AS INTEGER) AS congeners, CAST(count(*) FILTER (WHERE censored) AS INTEGER) AS censored_congeners,
       sum(lower) AS lower_sum, sum(upper) AS upper_sum
FROM g GROUP BY specimen_ID, organ
"""

DETECTION_LIMIT_HISTORY_SQL = f"""
WITH g AS (
  SELECT contaminant_code_SGU, contaminant, {SITE_CASE.format('s.laboratory')} AS laboratory, {UNIT_CASE} AS unit,
         CASE matvstd WHEN 'q' THEN '<LOQ' ELSE '<LOD' END AS LOQ_LOD, year, value
  FROM ({STAGED}) s WHERE substance_group <> 'Biological' AND value > 0 AND matvstd IN ('q', 'b')
), y AS (
  SELECT contaminant_code_SGU, contaminant, laboratory, unit, LOQ_LOD, year, count(*) AS n, min(value) AS min_limit,
         median(value) AS median_limit, max(value) AS max_limit
  FROM g WHERE unit IS NOT NULL GROUP BY ALL
)
SELECT *, lag(median_limit) OVER (PARTITION BY contaminant_code_SGU, contaminant, laboratory, unit, LOQ_LOD ORDER BY year) AS previous_median_limit
FROM y
"""

SPECIMEN_TISSUE_COVERAGE_SQL = f"""
WITH r AS (
  SELECT *, {SPECIES_CASE} AS species_EN, {UNIT_CASE} AS unit, matvstd IS NULL AND value > 0 AS measured
  FROM ({STAGED}) s WHERE substance_group = 'PFAS' AND specimen_ID IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.species_EN, a.year, a.contaminant, a.specimen_ID
  FROM r a JOIN r b USING (species_EN, year, contaminant, specimen_ID, unit)
  WHERE a.organ = 'LEVER' AND b.organ = 'MUSKEL' AND a.measured AND b.measured
), s AS (
  SELECT species_EN, year, contaminant, specimen_ID, coalesce(bool_or(organ = 'LEVER'), false) AS l, coalesce(bool_or(organ = 'MUSKEL'), false) AS m
  FROM r GROUP BY ALL
)
SELECT species_EN, year, contaminant, count(*) FILTER (WHERE l) AS liver, count(*) FILTER (WHERE m) AS muscle,
       count(*) FILTER (WHERE l AND m) AS both, count(p.specimen_ID) AS usable_pairs
FROM s LEFT JOIN pairs p USING (species_EN, year, contaminant, specimen_ID)
GROUP BY species_EN, year, contaminant
"""

SITE_TYPE_CONTRAST_SQL = f"""
WITH r AS (
  SELECT contaminant, {SPECIES_CASE} AS species_EN, organ, {UNIT_CASE} AS unit, {SITE_CASE.format('s.laboratory')} AS site, station_code_SGU, value
  FROM ({STAGED}) s WHERE substance_group <> 'Biological'
), l AS (
  SELECT contaminant, species_EN, organ, unit, site, station_code_SGU, median(value) AS level
  FROM r WHERE unit IS NOT NULL AND site IS NOT NULL GROUP BY ALL
), t AS (
  SELECT contaminant, species_EN, organ, unit, site, count(*) AS stations, median(level) AS median_value FROM l GROUP BY ALL
)
SELECT t.contaminant, t.species_EN, t.organ, t.unit, t.site AS laboratory, t.stations, t.median_value,
       coalesce(f.stations, 0) AS reference_stations, f.median_value AS reference_median,
       CASE WHEN f.median_value > 0 THEN t.median_value / f.median_value END AS ratio
FROM t LEFT JOIN t f ON f.site = 'Reference' AND f.contaminant = t.contaminant AND f.species_EN = t.species_EN
     AND f.organ IS NOT DISTINCT FROM t.organ AND f.unit = t.unit
WHERE t.site <> 'Reference'
"""

_STATION_POINTS = (
    f"SELECT DISTINCT nationellt_provplatsid AS station, e, n FROM analysis_results WHERE {IN_SCOPE} AND e IS NOT NULL AND n IS NOT NULL"
)

STATION_TREND_SUMMARY_SQL = f"""
WITH p AS (SELECT station, avg(latitude) AS latitude, avg(longitude) AS longitude FROM ({_reproject(_STATION_POINTS)}) r GROUP BY station)
SELECT t.station_code_SGU, p.latitude, p.longitude, t.contaminant, t.organ, t.unit, t.n_years, t.last_year, t.slope, k.tau,
       row_number() OVER (PARTITION BY t.station_code_SGU, t.contaminant
                          ORDER BY t.last_year DESC, t.n_years DESC, t.organ NULLS FIRST, t.unit NULLS FIRST) = 1 AS is_latest
FROM ({THEIL_SEN_SQL}) t
JOIN ({MANN_KENDALL_SQL}) k ON k.station_code_SGU IS NOT DISTINCT FROM t.station_code_SGU AND k.contaminant = t.contaminant
     AND k.organ IS NOT DISTINCT FROM t.organ AND k.unit = t.unit
LEFT JOIN p ON p.station = t.station_code_SGU
"""

NEAREST_REFERENCE_STATION_SQL = f"""
WITH r AS (
  SELECT nationellt_provplatsid AS station, {SPECIES_CASE} AS species_EN, {SITE_CASE.format('provplatstyp')} AS site, e, n
  FROM analysis_results WHERE {IN_SCOPE} AND {PURPOSE_KEPT} AND nationellt_provplatsid IS NOT NULL AND e IS NOT NULL AND n IS NOT NULL
), p AS (SELECT station, avg(e) AS x, avg(n) AS y FROM (SELECT DISTINCT station, e, n FROM r) d GROUP BY station),
s AS (SELECT DISTINCT station, species_EN, x, y FROM r JOIN p USING (station) WHERE site IN ('Impacted', 'Point source', 'Industrial harbour')),
f AS (SELECT DISTINCT station, species_EN, x, y FROM r JOIN p USING (station) WHERE site = 'Reference'),
d AS (SELECT s.station, s.species_EN, f.station AS other, sqrt(pow(s.x - f.x, 2) + pow(s.y - f.y, 2)) AS distance
      FROM s LEFT JOIN f ON f.species_EN = s.species_EN AND f.station <> s.station)
SELECT station AS station_code_SGU, species_EN, other AS reference_station, distance AS distance_m
FROM d QUALIFY row_number() OVER (PARTITION BY station, species_EN ORDER BY distance, other) = 1
"""
