"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over views named like the input tables
(``analysis_results``, ``substance_lookup``, ``tissue_factors``,
``fish_sheet``, ``target_columns``, ``result_pages``).  The tests run them in
DuckDB and compare with the Spark jobs.  They are written from the job
definitions, independently of the Spark code paths.
"""

from __future__ import annotations

from coastharm.functions.geo import SWEREF99_TM
from coastharm.schemas import FEATURE_COLUMNS

# --- shared fragments -------------------------------------------------------

SAMPLING_DATE = (
    "CASE WHEN regexp_matches(substr(provtagningsdatum, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN CAST(try_strptime(substr(provtagningsdatum, 1, 10), '%Y-%m-%d') AS DATE) END"
)

IN_SCOPE = (
    "art IN ('Abborre', 'Tanglake') AND provplatsmiljo = 'HAV-BRACKV' AND media = 'Biota' "
    f"AND ({SAMPLING_DATE}) BETWEEN DATE '2014-01-01' AND DATE '2023-12-31'"
)

PURPOSE_KEPT = "provtagningssyfte IS NOT NULL AND provtagningssyfte NOT IN ('NMO', 'SCREENING', 'OVRIGT', 'KO')"

UNIT_CASE = """CASE enhet
    WHEN 'ug.g-1.tv-1' THEN 'ug.g-1.dw-1' WHEN 'mg.kg-1.tv-1' THEN 'ug.g-1.dw-1'
    WHEN 'ng.g-1.vv-1' THEN 'ng.g-1.ww-1' WHEN 'ug.kg-1.vv-1' THEN 'ng.g-1.ww-1'
    WHEN 'mg.kg-1.vv-1' THEN 'ug.g-1.ww-1'
    WHEN 'mg.kg-1.lv-1' THEN 'ug.g-1.lw-1' WHEN 'ug.g-1.lv-1' THEN 'ug.g-1.lw-1'
    WHEN 'ng.g-1.lv-1' THEN 'ng.g-1.lw-1' WHEN 'ng.g-1.tv-1' THEN 'ng.g-1.dw-1'
    WHEN 'pg.g-1.lv-1' THEN 'pg.g-1.lw-1' WHEN 'pg.g-1.vv-1' THEN 'pg.g-1.ww-1' END"""

SEASON_CASE = """CASE WHEN month(date) IN (1, 2) THEN 'Winter'
    WHEN month(date) BETWEEN 3 AND 6 THEN 'Spring'
    WHEN month(date) = 7 AND day(date) BETWEEN 10 AND 15 THEN 'Spring'
    WHEN month(date) = 7 AND day(date) >= 16 THEN 'Autumn'
    WHEN month(date) BETWEEN 8 AND 12 THEN 'Autumn' END"""

STAGED = f"""
SELECT a.provkodoriginal AS specimen_ID, a.rapportkodlabb AS sample_ID, a.d AS date,
       CAST(year(a.d) AS INTEGER) AS year, lpad(CAST(month(a.d) AS VARCHAR), 2, '0') AS month,
       lpad(CAST(day(a.d) AS VARCHAR), 2, '0') AS day,
       a.nationellt_provplatsid AS station_code_SGU, a.provplatsnamn AS station_name,
       a.ntlkemiparameterid AS contaminant_code_SGU, a.matvardetal AS value, a.enhet, a.matvstd,
       a.matosakerhet AS uncertainty, a.art, a.organ, a.kon, CAST(a.antal AS INTEGER) AS number_individuals,
       a.provplatstyp AS laboratory, a.analysinstrument, a.analysmetod,
       l.contaminant, l.substance_group, l.CAS_number
FROM (SELECT *, {SAMPLING_DATE} AS d FROM analysis_results) a
JOIN substance_lookup l ON l.UNIK_PARAMETERKOD = a.ntlkemiparameterid
WHERE a.art IN ('Abborre', 'Tanglake') AND a.provplatsmiljo = 'HAV-BRACKV' AND a.media = 'Biota'
  AND a.d BETWEEN DATE '2014-01-01' AND DATE '2023-12-31'
  AND a.provtagningssyfte IS NOT NULL AND a.provtagningssyfte NOT IN ('NMO', 'SCREENING', 'OVRIGT', 'KO')
  AND a.matvardetal IS NOT NULL AND NOT isnan(a.matvardetal)
"""


def _reproject(source: str) -> str:
    """Inverse SWEREF 99 TM over a relation with columns e and n."""
    k = SWEREF99_TM.constants()
    fe, fn, lon0 = SWEREF99_TM.false_easting, SWEREF99_TM.false_northing, SWEREF99_TM.central_meridian
    sx = " + ".join(f"{k[f'd{j}']!r} * sin({2 * j} * x) * cosh({2 * j} * y)" for j in range(1, 5))
    sy = " + ".join(f"{k[f'd{j}']!r} * cos({2 * j} * x) * sinh({2 * j} * y)" for j in range(1, 5))
    return f"""
SELECT *, degrees(p + sin(p) * cos(p) * ({k['A']!r} + {k['B']!r} * sin(p) * sin(p)
           + {k['C']!r} * pow(sin(p), 4) + {k['D']!r} * pow(sin(p), 6))) AS latitude,
       {lon0!r} + degrees(atan(sinh(YY) / cos(XX))) AS longitude
FROM (SELECT *, asin(sin(XX) / cosh(YY)) AS p
      FROM (SELECT *, x - ({sx}) AS XX, y - ({sy}) AS YY
            FROM (SELECT *, (n - {fn!r}) / {k['kR']!r} AS x, (e - {fe!r}) / {k['kR']!r} AS y
                  FROM ({source}) src) s1) s2) s3
"""


POSITIONS = f"""
SELECT station_name, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM ({_reproject(f"SELECT DISTINCT provplatsnamn AS station_name, e, n FROM analysis_results WHERE {IN_SCOPE} AND e IS NOT NULL AND n IS NOT NULL")}) r
GROUP BY station_name
"""

COVARIATES = f"""
SELECT sample_ID,
       avg(CASE WHEN contaminant_code_SGU = 'CH12/68' THEN value END) AS fat_percentage,
       avg(CASE WHEN contaminant_code_SGU = 'CH12/224' THEN value END) AS dry_weight_percentage
FROM ({STAGED}) s
WHERE contaminant_code_SGU IN ('CH12/68', 'CH12/224')
GROUP BY sample_ID
"""

FACTORS_LONG = """
SELECT contaminant, 'perch' AS species_EN, CAST(perch AS DOUBLE) AS TC FROM tissue_factors WHERE perch IS NOT NULL
UNION ALL
SELECT contaminant, 'eelpout' AS species_EN, CAST(eelpout AS DOUBLE) AS TC FROM tissue_factors
WHERE perch IS NOT NULL AND eelpout IS NOT NULL
"""

# --- queries ----------------------------------------------------------------

STAGED_MEASUREMENTS_SQL = STAGED

STATION_POSITIONS_SQL = POSITIONS

SAMPLE_COVARIATES_SQL = COVARIATES

UNPIVOT_FACTORS_SQL = FACTORS_LONG

FILTER_SCOPE_SQL = f"SELECT * FROM analysis_results WHERE {IN_SCOPE}"

EXCLUDE_PURPOSES_SQL = f"SELECT * FROM analysis_results WHERE {PURPOSE_KEPT}"

ATTACHED_COVARIATES_SQL = f"""
SELECT s.specimen_ID, s.sample_ID, s.contaminant_code_SGU, s.contaminant, s.organ, s.value,
       c.fat_percentage, c.dry_weight_percentage
FROM ({STAGED}) s LEFT JOIN ({COVARIATES}) c ON s.sample_ID IS NOT DISTINCT FROM c.sample_ID
WHERE s.substance_group <> 'Biological'
"""

ATTACHED_POSITIONS_SQL = f"""
SELECT s.specimen_ID, s.contaminant_code_SGU, s.station_code_SGU,
       CASE s.station_name WHEN 'Sa1' THEN 'Oxelosund_Sa1' WHEN 'Da1' THEN 'Oxelosund_Da1'
            WHEN 'Ha1' THEN 'Oxelosund_Ha1' ELSE s.station_name END AS station_name,
       p.latitude, p.longitude
FROM ({STAGED}) s LEFT JOIN ({POSITIONS}) p ON s.station_name IS NOT DISTINCT FROM p.station_name
WHERE s.substance_group <> 'Biological'
"""

PFAS_LIVER_EQUIVALENT_SQL = f"""
WITH m AS (
  SELECT s.*, CASE s.art WHEN 'Abborre' THEN 'perch' WHEN 'Tanglake' THEN 'eelpout' END AS species_EN,
         CASE s.organ WHEN 'LEVER' THEN 'Liver' WHEN 'MUSKEL' THEN 'Muscle' ELSE s.organ END AS organ2
  FROM ({STAGED}) s WHERE s.substance_group = 'PFAS'
), j AS (
  SELECT m.*, f.TC FROM m LEFT JOIN ({FACTORS_LONG}) f ON f.species_EN = m.species_EN AND f.contaminant = m.contaminant
)
SELECT specimen_ID, sample_ID, station_code_SGU, species_EN, contaminant,
       CASE WHEN organ2 = 'Muscle' THEN 'Liver' ELSE organ2 END AS organ,
       CASE WHEN organ2 = 'Muscle' THEN value * TC ELSE value END AS value, uncertainty, matvstd
FROM j WHERE (CASE WHEN organ2 = 'Muscle' THEN value * TC ELSE value END) IS NOT NULL
"""

HARMONIZED_LONG_SQL = f"""
WITH m AS (
  SELECT s.*,
         CASE s.art WHEN 'Abborre' THEN 'Perca fluviatilis' WHEN 'Tanglake' THEN 'Zoarces viviparus' END AS species,
         CASE s.art WHEN 'Abborre' THEN 'perch' WHEN 'Tanglake' THEN 'eelpout' END AS species_EN,
         CASE s.kon WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'X' THEN 'Mixed'
              WHEN 'H' THEN 'Hermaphrodite' WHEN 'I' THEN 'Immature' END AS sex,
         {UNIT_CASE} AS unit,
         CASE s.organ WHEN 'LEVER' THEN 'Liver' WHEN 'MUSKEL' THEN 'Muscle' ELSE s.organ END AS organ2,
         CASE s.laboratory WHEN 'PaverkadMiljo' THEN 'Impacted' WHEN 'Ej_bedomd_okand' THEN 'Unknown'
              WHEN 'Bakgrund' THEN 'Reference' WHEN 'Punktkalla' THEN 'Point source'
              WHEN 'LokalBakgrund' THEN 'Impacted background' WHEN 'Industrihamn' THEN 'Industrial harbour' END AS site,
         {SEASON_CASE} AS season,
         CASE WHEN s.matvstd IS NULL THEN '>LOQ' WHEN s.matvstd = 'q' THEN '<LOQ' WHEN s.matvstd = 'b' THEN '<LOD'
              WHEN s.matvstd = 'Ja' THEN '>LOD, <LOQ' END AS LOQ_LOD,
         coalesce(s.matvstd IN ('q', 'b', 'Ja'), false) AS is_censored
  FROM ({STAGED}) s WHERE s.substance_group <> 'Biological'
), j AS (
  SELECT m.*, c.fat_percentage, c.dry_weight_percentage, f.TC, p.latitude, p.longitude,
         CASE WHEN m.substance_group = 'PFAS' AND m.organ2 = 'Muscle' THEN m.value * f.TC ELSE m.value END AS value2
  FROM m
  LEFT JOIN ({COVARIATES}) c ON m.sample_ID IS NOT DISTINCT FROM c.sample_ID
  LEFT JOIN ({FACTORS_LONG}) f ON f.species_EN = m.species_EN AND f.contaminant = m.contaminant
  LEFT JOIN ({POSITIONS}) p ON m.station_name IS NOT DISTINCT FROM p.station_name
)
SELECT specimen_ID, sample_ID, year, month, day, date, season,
       CASE station_name WHEN 'Sa1' THEN 'Oxelosund_Sa1' WHEN 'Da1' THEN 'Oxelosund_Da1'
            WHEN 'Ha1' THEN 'Oxelosund_Ha1' ELSE station_name END AS station_name,
       station_code_SGU, latitude, longitude, site AS laboratory, 'Fish' AS class, species, species_EN, sex,
       CASE WHEN substance_group = 'PFAS' AND organ2 = 'Muscle' THEN 'Liver' ELSE organ2 END AS organ,
       number_individuals, contaminant, substance_group, contaminant_code_SGU, CAS_number,
       value2 AS value, unit, uncertainty, LOQ_LOD, is_censored, fat_percentage, dry_weight_percentage,
       analysinstrument, analysmetod
FROM j WHERE value2 IS NOT NULL
"""

CONFORMED_STAGED_SQL = f"""
SELECT specimen_ID, sample_ID, year, month, day, date, CAST(NULL AS VARCHAR) AS season, station_name,
       station_code_SGU, CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude, laboratory,
       CAST(NULL AS VARCHAR) AS class, CAST(NULL AS VARCHAR) AS species, CAST(NULL AS VARCHAR) AS species_EN,
       CAST(NULL AS VARCHAR) AS sex, organ, number_individuals, contaminant, substance_group,
       contaminant_code_SGU, CAS_number, value, CAST(NULL AS VARCHAR) AS unit, uncertainty,
       CAST(NULL AS VARCHAR) AS LOQ_LOD, CAST(NULL AS BOOLEAN) AS is_censored,
       CAST(NULL AS DOUBLE) AS fat_percentage, CAST(NULL AS DOUBLE) AS dry_weight_percentage,
       analysinstrument, analysmetod
FROM ({STAGED}) s
"""

DATE_PARTS_SQL = f"""
SELECT provtagningsdatum, d AS date, CAST(year(d) AS INTEGER) AS year,
       lpad(CAST(month(d) AS VARCHAR), 2, '0') AS month, lpad(CAST(day(d) AS VARCHAR), 2, '0') AS day
FROM (SELECT DISTINCT provtagningsdatum, {SAMPLING_DATE} AS d FROM analysis_results) t
"""

SEASONS_SQL = f"""
SELECT provtagningsdatum, {SEASON_CASE} AS season
FROM (SELECT DISTINCT provtagningsdatum, {SAMPLING_DATE} AS date FROM analysis_results) t
"""

SPECIES_NAMES_SQL = """
SELECT art, CASE art WHEN 'Abborre' THEN 'Perca fluviatilis' WHEN 'Tanglake' THEN 'Zoarces viviparus' END AS species,
       CASE art WHEN 'Abborre' THEN 'perch' WHEN 'Tanglake' THEN 'eelpout' END AS species_EN
FROM (SELECT DISTINCT art FROM analysis_results) t
"""

UNIT_LABELS_SQL = f"SELECT enhet, {UNIT_CASE} AS unit FROM (SELECT DISTINCT enhet FROM analysis_results) t"

ORGAN_NAMES_SQL = """
SELECT organ AS source_organ, CASE organ WHEN 'LEVER' THEN 'Liver' WHEN 'MUSKEL' THEN 'Muscle' ELSE organ END AS organ
FROM (SELECT DISTINCT organ FROM analysis_results) t
"""

SEX_NAMES_SQL = """
SELECT kon, CASE kon WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'X' THEN 'Mixed'
       WHEN 'H' THEN 'Hermaphrodite' WHEN 'I' THEN 'Immature' END AS sex
FROM (SELECT DISTINCT kon FROM analysis_results) t
"""

SITE_TYPES_SQL = """
SELECT provplatstyp, CASE provplatstyp WHEN 'PaverkadMiljo' THEN 'Impacted' WHEN 'Ej_bedomd_okand' THEN 'Unknown'
       WHEN 'Bakgrund' THEN 'Reference' WHEN 'Punktkalla' THEN 'Point source'
       WHEN 'LokalBakgrund' THEN 'Impacted background' WHEN 'Industrihamn' THEN 'Industrial harbour' END AS laboratory
FROM (SELECT DISTINCT provplatstyp FROM analysis_results) t
"""

FLAG_LABELS_SQL = """
SELECT matvstd,
       CASE WHEN matvstd IS NULL THEN '>LOQ' WHEN matvstd = 'q' THEN '<LOQ' WHEN matvstd = 'b' THEN '<LOD'
            WHEN matvstd = 'Ja' THEN '>LOD, <LOQ' END AS LOQ_LOD,
       coalesce(matvstd IN ('q', 'b', 'Ja'), false) AS is_censored
FROM (SELECT DISTINCT matvstd FROM analysis_results) t
"""

STATION_ALIASES_SQL = """
SELECT provplatsnamn, CASE provplatsnamn WHEN 'Sa1' THEN 'Oxelosund_Sa1' WHEN 'Da1' THEN 'Oxelosund_Da1'
       WHEN 'Ha1' THEN 'Oxelosund_Ha1' ELSE provplatsnamn END AS station_name
FROM (SELECT DISTINCT provplatsnamn FROM analysis_results) t
"""

REPROJECTED_POINTS_SQL = f"""
SELECT e, n, latitude, longitude
FROM ({_reproject("SELECT DISTINCT e, n FROM analysis_results WHERE e IS NOT NULL AND n IS NOT NULL")}) r
"""


# --- wide (city sheet) family ------------------------------------------------


def _sheet_layout():
    from coastharm.schemas import CITY_SHEET_HEADERS, city_sheet_columns

    return list(zip(city_sheet_columns(), CITY_SHEET_HEADERS))


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_LAYOUT = _sheet_layout()
_NAMES = [c for c, _ in _LAYOUT]
_AFTER_FAT = _NAMES[_NAMES.index("fetthalt_muskel") + 1 :]
_MEASURES = (
    _NAMES[_NAMES.index("pcb28_ug_kg_vv_muskel") : _NAMES.index("pbde209_ug_kg_vv_muskel") + 1]
    + _NAMES[_NAMES.index("pcb_28_ng_g_lipid_muskel") : _NAMES.index("pbde_209_ng_g_lipid_muskel") + 1]
    + ["hbcd_ng_g_lipid_muskel", "hbcd_ug_kg_vv_muskel"]
    + _NAMES[_NAMES.index("pfos_mb_ug_kg_vv_muskel") : _NAMES.index("kvicksilver_mb_ug_kg_vv_muskel") + 1]
)
_MEASURES = [c for c in _MEASURES if not c.startswith("summapcb")]
_HEADER_OF = dict(_LAYOUT)

_UNITS_RE = "(mg/kg|µg/kg|ug/kg|ng/g|pg/g|ng/kg)"

HEADERS_VALUES = "(VALUES " + ", ".join(f"({_q(c)}, {_q(_HEADER_OF[c])})" for c in _AFTER_FAT) + ") AS h(column_name, header)"

MEASURE_HEADERS_VALUES = "(VALUES " + ", ".join(f"({_q(c)}, {_q(_HEADER_OF[c])})" for c in _MEASURES) + ") AS h(column_name, header)"

_NARROW_COLS = ["lokal", "art", "poolat_prov_ja_nej"] + [
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    for c in ["ar", "antal_fiskar_i_poolat_prov", "fetthalt_muskel"] + _MEASURES
]

NARROWED_SHEET_SQL = f"""
SELECT {', '.join(_NARROW_COLS)},
       lokal || '_' || coalesce(CAST(CAST(trunc(CASE WHEN isnan(ar) THEN NULL ELSE ar END) AS BIGINT) AS VARCHAR), 'NA') AS specimen_ID
FROM fish_sheet WHERE lokal IN ('Lilla Värtan', 'Strömmen', 'Brunnsviken')
"""

PRUNE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT {_q(c)} AS column_name, coalesce(bool_or({c} >= 0), false) AS kept FROM ({NARROWED_SHEET_SQL}) n"
    for c in _MEASURES
)

DECODED_HEADERS_SQL = f"""
WITH t AS (SELECT header, string_split_regex(trim(header), '\\s+') AS tok FROM {HEADERS_VALUES}),
u AS (SELECT header, tok, CASE WHEN len(tok) >= 3 THEN tok[-3] END AS t3 FROM t)
SELECT header,
       CASE WHEN regexp_full_match(t3, '{_UNITS_RE}')
            THEN trim(regexp_replace(header, '\\s+{_UNITS_RE}\\s+\\S+\\s+\\S+$', ''))
            ELSE header END AS analyte,
       nullif(regexp_extract(t3, '{_UNITS_RE}$'), '') AS unit,
       CASE WHEN len(tok) >= 2 THEN tok[-2] END AS basis,
       tok[-1] AS tissue
FROM u
"""

HEADER_MAP_SQL = f"""
WITH t AS (SELECT header, string_split_regex(trim(header), '\\s+') AS tok FROM {MEASURE_HEADERS_VALUES}),
u AS (SELECT header, tok, CASE WHEN len(tok) >= 3 THEN tok[-3] END AS t3 FROM t),
d AS (
  SELECT header,
         CASE WHEN regexp_full_match(t3, '{_UNITS_RE}')
              THEN trim(regexp_replace(header, '\\s+{_UNITS_RE}\\s+\\S+\\s+\\S+$', '')) ELSE header END AS analyte,
         nullif(regexp_extract(t3, '{_UNITS_RE}$'), '') AS unit,
         CASE WHEN len(tok) >= 2 THEN tok[-2] END AS basis, tok[-1] AS tissue
  FROM u
), c AS (
  SELECT header,
         regexp_replace(regexp_replace(
           CASE WHEN upper(regexp_replace(CASE analyte WHEN 'Kvicksilver (MB)' THEN 'Hg' WHEN 'PFOS (MB)' THEN 'PFOS' ELSE analyte END, '[ *\\-]', '', 'g')) = 'HG'
                THEN 'Hg'
                ELSE upper(regexp_replace(CASE analyte WHEN 'Kvicksilver (MB)' THEN 'Hg' WHEN 'PFOS (MB)' THEN 'PFOS' ELSE analyte END, '[ *\\-]', '', 'g')) END,
           '^PCB([0-9])', 'CB\\1'), '^PBDE([0-9])', 'BDE\\1') AS contaminant,
         CASE WHEN unit IN ('µg/kg', 'ng/g') AND basis = 'vv' THEN 'ng.g-1.ww-1'
              WHEN unit IN ('µg/kg', 'ng/g') AND basis = 'lipid' THEN 'ng.g-1.lw-1' END AS unit,
         CASE tissue WHEN 'lever' THEN 'Liver' WHEN 'muskel' THEN 'Muscle' END AS organ
  FROM d
)
SELECT c.header, c.contaminant, c.unit, c.organ, l.substance_group, l.UNIK_PARAMETERKOD AS contaminant_code_SGU, l.CAS_number
FROM c LEFT JOIN substance_lookup l ON l.contaminant = c.contaminant
"""

MELTED_SQL = f"""
WITH n AS ({NARROWED_SHEET_SQL}),
p AS ({PRUNE_REPORT_SQL}),
m AS (UNPIVOT n ON {', '.join(_MEASURES)} INTO NAME column_name VALUE cell)
SELECT m.specimen_ID, m.lokal AS station_name, CAST(trunc(m.ar) AS INTEGER) AS year,
       CAST(trunc(m.antal_fiskar_i_poolat_prov) AS INTEGER) AS number_individuals,
       m.fetthalt_muskel AS fat_percentage, h.header, abs(m.cell) AS value, m.cell <= 0 AS is_censored
FROM m JOIN p ON p.column_name = m.column_name AND p.kept
JOIN {MEASURE_HEADERS_VALUES} ON h.column_name = m.column_name
"""

SIGN_CENSORING_SQL = f"""
SELECT DISTINCT v AS source_value, abs(v) AS value, v <= 0 AS is_censored
FROM (UNPIVOT (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _AFTER_FAT)} FROM fish_sheet)
      ON {', '.join(_AFTER_FAT)} INTO NAME k VALUE v) u
WHERE v IS NOT NULL AND NOT isnan(v)
"""

_PAIRED = f"SELECT m.*, hm.contaminant, hm.unit, hm.organ, hm.substance_group, hm.contaminant_code_SGU, hm.CAS_number FROM ({MELTED_SQL}) m LEFT JOIN ({HEADER_MAP_SQL}) hm ON hm.header = m.header"

_PERCH = "SELECT contaminant, CAST(perch AS DOUBLE) AS TC FROM tissue_factors WHERE perch IS NOT NULL"

WIDE_TISSUE_CONVERSION_SQL = f"""
WITH j AS (SELECT p.*, f.TC FROM ({_PAIRED}) p LEFT JOIN ({_PERCH}) f ON f.contaminant = p.contaminant
           WHERE p.substance_group = 'PFAS')
SELECT specimen_ID, header, contaminant, CASE WHEN organ = 'Muscle' THEN 'Liver' ELSE organ END AS organ,
       CASE WHEN organ = 'Muscle' THEN value * TC ELSE value END AS value, is_censored
FROM j WHERE (CASE WHEN organ = 'Muscle' THEN value * TC ELSE value END) IS NOT NULL
"""

LIPID_NORMALISED_SQL = f"""
WITH j AS (SELECT * FROM ({_PAIRED}) p WHERE substance_group IN ('BFRs', 'PCBs') AND unit IN ('ng.g-1.ww-1', 'ng.g-1.lw-1'))
SELECT specimen_ID, header, contaminant, 'ng.g-1.lw-1' AS unit,
       CASE WHEN unit = 'ng.g-1.ww-1' THEN value / (fat_percentage / 100) ELSE value END AS value, is_censored
FROM j WHERE unit = 'ng.g-1.lw-1' OR (fat_percentage IS NOT NULL AND fat_percentage <> 0)
"""

UNMATCHED_WIDE_ANALYTES_SQL = f"""
WITH n AS ({NARROWED_SHEET_SQL}),
cells AS ({' UNION ALL '.join(f"SELECT {_q(_HEADER_OF[c])} AS header, count({c}) AS cells FROM n" for c in _MEASURES)})
SELECT hm.header, hm.contaminant, CAST(cells.cells AS BIGINT) AS cells
FROM ({HEADER_MAP_SQL}) hm LEFT JOIN cells ON cells.header = hm.header
WHERE hm.substance_group IS NULL
"""

HARMONIZED_WIDE_SQL = f"""
WITH j AS (SELECT p.*, f.TC FROM ({_PAIRED}) p LEFT JOIN ({_PERCH}) f ON f.contaminant = p.contaminant),
c AS (
  SELECT *, CASE WHEN substance_group = 'PFAS' AND organ = 'Muscle' THEN value * TC ELSE value END AS v1,
         CASE WHEN substance_group = 'PFAS' AND organ = 'Muscle' THEN 'Liver' ELSE organ END AS organ1
  FROM j
), l AS (
  SELECT *,
         CASE WHEN substance_group IN ('BFRs', 'PCBs') AND unit = 'ng.g-1.ww-1'
              THEN (CASE WHEN fat_percentage <> 0 THEN v1 / (fat_percentage / 100) END) ELSE v1 END AS v2,
         CASE WHEN substance_group IN ('BFRs', 'PCBs') AND unit = 'ng.g-1.ww-1' THEN 'ng.g-1.lw-1' ELSE unit END AS unit2
  FROM c
)
SELECT specimen_ID, CAST(NULL AS VARCHAR) AS sample_ID, year, CAST(NULL AS VARCHAR) AS month, CAST(NULL AS VARCHAR) AS day,
       CAST(NULL AS DATE) AS date, CAST(NULL AS VARCHAR) AS season, station_name, CAST(NULL AS VARCHAR) AS station_code_SGU,
       CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude, CAST(NULL AS VARCHAR) AS laboratory,
       'Fish' AS class, CAST(NULL AS VARCHAR) AS species, 'Perch' AS species_EN, CAST(NULL AS VARCHAR) AS sex,
       organ1 AS organ, number_individuals, contaminant, substance_group, contaminant_code_SGU, CAS_number,
       v2 AS value, unit2 AS unit, CAST(NULL AS DOUBLE) AS uncertainty, CAST(NULL AS VARCHAR) AS LOQ_LOD, is_censored,
       fat_percentage, CAST(NULL AS DOUBLE) AS dry_weight_percentage, CAST(NULL AS VARCHAR) AS analysinstrument,
       CAST(NULL AS VARCHAR) AS analysmetod
FROM l WHERE substance_group IS NOT NULL AND v2 IS NOT NULL
"""

COMBINED_SOURCES_SQL = f"SELECT * FROM ({HARMONIZED_LONG_SQL}) a UNION ALL SELECT * FROM ({HARMONIZED_WIDE_SQL}) b"


# --- reports and statistics ------------------------------------------------

_CONTAMINANT_ROWS = f"SELECT * FROM ({STAGED}) s WHERE substance_group <> 'Biological'"

_UNIT_ROWS = f"SELECT * FROM (SELECT s.*, {UNIT_CASE} AS unit FROM ({_CONTAMINANT_ROWS}) s) u WHERE unit IS NOT NULL"

STATION_YEAR_SUMMARY_SQL = f"""
SELECT station_code_SGU, year, substance_group, count(*) AS rows, count(DISTINCT specimen_ID) AS specimens,
       count(*) FILTER (WHERE matvstd IN ('q', 'b', 'Ja')) AS censored, count(DISTINCT contaminant) AS contaminants
FROM ({_CONTAMINANT_ROWS}) s GROUP BY station_code_SGU, year, substance_group
"""

CENSORING_RATE_SQL = f"""
SELECT contaminant_code_SGU, contaminant, count(*) AS rows,
       count(*) FILTER (WHERE matvstd IN ('q', 'b', 'Ja')) AS censored,
       (count(*) FILTER (WHERE matvstd IN ('q', 'b', 'Ja')))::DOUBLE / count(*) AS censored_share
FROM ({_CONTAMINANT_ROWS}) s GROUP BY contaminant_code_SGU, contaminant
"""

SPECIMEN_SUMMARY_SQL = f"""
SELECT specimen_ID, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT organ) FILTER (WHERE organ IS NOT NULL)), []) AS organs,
       count(DISTINCT contaminant) AS contaminants, min(date) AS first_date, max(date) AS last_date
FROM ({STAGED}) s WHERE specimen_ID IS NOT NULL GROUP BY specimen_ID
"""

VALIDATION_SQL = """
WITH codes AS (SELECT DISTINCT UNIK_PARAMETERKOD AS code FROM substance_lookup WHERE UNIK_PARAMETERKOD IS NOT NULL),
r AS (
  SELECT a.feature_id, a.fetched_at, list_sort(list_filter([
    CASE WHEN NOT coalesce(regexp_matches(substr(provtagningsdatum, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              AND try_strptime(substr(provtagningsdatum, 1, 10), '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END,
    CASE WHEN e IS NULL OR n IS NULL THEN 'missing_position' END,
    CASE WHEN provkodoriginal IS NULL THEN 'missing_specimen' END,
    CASE WHEN matvardetal IS NULL OR isnan(matvardetal) THEN 'missing_value' END,
    CASE WHEN matvardetal < 0 THEN 'negative_value' END,
    CASE WHEN c.code IS NULL THEN 'unknown_code' END,
    CASE WHEN matvstd IS NOT NULL AND matvstd NOT IN ('q', 'b', 'Ja') THEN 'unknown_flag' END,
    CASE WHEN enhet IS NULL OR enhet NOT IN ('%', 'ug.g-1.tv-1', 'mg.kg-1.tv-1', 'ng.g-1.vv-1', 'ug.kg-1.vv-1',
         'mg.kg-1.vv-1', 'mg.kg-1.lv-1', 'ug.g-1.lv-1', 'ng.g-1.lv-1', 'ng.g-1.tv-1', 'pg.g-1.lv-1', 'pg.g-1.vv-1')
         THEN 'unknown_unit' END], lambda x: x IS NOT NULL)) AS reasons
  FROM analysis_results a LEFT JOIN codes c ON c.code = a.ntlkemiparameterid
)
SELECT * FROM r WHERE len(reasons) > 0
"""

UNMATCHED_CODES_SQL = f"""
SELECT ntlkemiparameterid, count(*) AS rows, count(DISTINCT provkodoriginal) AS specimens,
       CAST(min(year(d)) AS INTEGER) AS first_year, CAST(max(year(d)) AS INTEGER) AS last_year
FROM (SELECT *, {SAMPLING_DATE} AS d FROM analysis_results) a
WHERE ntlkemiparameterid IS NULL OR ntlkemiparameterid NOT IN
      (SELECT UNIK_PARAMETERKOD FROM substance_lookup WHERE UNIK_PARAMETERKOD IS NOT NULL)
GROUP BY ntlkemiparameterid
"""

DUPLICATE_FEATURES_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM analysis_results GROUP BY ALL)
SELECT feature_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at,
       count(DISTINCT matvardetal) + max(CASE WHEN matvardetal IS NULL THEN 1 ELSE 0 END) > 1 AS value_changed
FROM v GROUP BY feature_id HAVING sum(copies) > 1
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM analysis_results"

LATEST_FEATURES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY feature_id ORDER BY fetched_at DESC) AS rn FROM analysis_results) t
WHERE rn = 1
"""

LOOKUP_INTEGRITY_SQL = """
SELECT UNIK_PARAMETERKOD, contaminant,
       coalesce(regexp_matches(contaminant, '^[\\s\\p{Z}]|[\\s\\p{Z}]$'), false) AS name_padded,
       coalesce(count(*) OVER (PARTITION BY contaminant) > 1 AND contaminant IS NOT NULL, false) AS name_repeated,
       CAS_number IS NULL OR CAS_number = '' OR CAS_number = '-' AS cas_missing,
       coalesce(contains(CAS_number, ';'), false) AS cas_multiple,
       coalesce(regexp_full_match(CAS_number, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS cas_date_like
FROM substance_lookup
"""

STATION_NAME_CONFLICTS_SQL = """
WITH g AS (
  SELECT provplatsnamn, count(DISTINCT nationellt_provplatsid) AS station_ids,
         count(DISTINCT CASE WHEN e IS NOT NULL AND n IS NOT NULL THEN struct_pack(e := e, n := n) END) AS positions,
         sqrt(pow(max(e) FILTER (WHERE e IS NOT NULL AND n IS NOT NULL) - min(e) FILTER (WHERE e IS NOT NULL AND n IS NOT NULL), 2)
            + pow(max(n) FILTER (WHERE e IS NOT NULL AND n IS NOT NULL) - min(n) FILTER (WHERE e IS NOT NULL AND n IS NOT NULL), 2)) AS spread_m
  FROM analysis_results WHERE provplatsnamn IS NOT NULL GROUP BY provplatsnamn
)
SELECT * FROM g WHERE station_ids > 1 OR spread_m > 1000
"""

LATE_ARRIVALS_SQL = f"""
WITH t AS (SELECT min(fetched_at) AS t0 FROM analysis_results)
SELECT CAST(year({SAMPLING_DATE}) AS INTEGER) AS sampling_year, count(*) AS rows,
       count(*) FILTER (WHERE fetched_at > t.t0 + INTERVAL 28 DAY) AS late_rows,
       (count(*) FILTER (WHERE fetched_at > t.t0 + INTERVAL 28 DAY))::DOUBLE / count(*) AS late_share,
       max(fetched_at) AS last_fetched_at
FROM analysis_results, t GROUP BY 1
"""

ANNUAL_MEDIANS_SQL = f"""
SELECT station_code_SGU, contaminant, organ, unit, year, count(*) AS n, median(value) AS median_value
FROM ({_UNIT_ROWS}) u GROUP BY station_code_SGU, contaminant, organ, unit, year
"""

_SERIES = f"""
WITH am AS ({ANNUAL_MEDIANS_SQL}),
s AS (SELECT station_code_SGU, contaminant, organ, unit, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year
      FROM am GROUP BY ALL HAVING count(*) >= 5),
p AS (SELECT i.station_code_SGU, i.contaminant, i.organ, i.unit, (j.median_value - i.median_value) / (j.year - i.year) AS slope,
             sign(j.median_value - i.median_value) AS sgn
      FROM am i JOIN am j ON i.station_code_SGU IS NOT DISTINCT FROM j.station_code_SGU AND i.contaminant = j.contaminant
           AND i.organ IS NOT DISTINCT FROM j.organ AND i.unit = j.unit AND i.year < j.year)
"""

THEIL_SEN_SQL = _SERIES + """
SELECT s.station_code_SGU, s.contaminant, s.organ, s.unit, CAST(s.n_years AS INTEGER) AS n_years,
       s.first_year, s.last_year, median(p.slope) AS slope
FROM s JOIN p ON s.station_code_SGU IS NOT DISTINCT FROM p.station_code_SGU AND s.contaminant = p.contaminant
     AND s.organ IS NOT DISTINCT FROM p.organ AND s.unit = p.unit
GROUP BY s.station_code_SGU, s.contaminant, s.organ, s.unit, s.n_years, s.first_year, s.last_year
"""

MANN_KENDALL_SQL = _SERIES + """
SELECT s.station_code_SGU, s.contaminant, s.organ, s.unit, CAST(s.n_years AS INTEGER) AS n_years,
       CAST(sum(p.sgn) AS BIGINT) AS s, sum(p.sgn) / (s.n_years * (s.n_years - 1) / 2) AS tau
FROM s JOIN p ON s.station_code_SGU IS NOT DISTINCT FROM p.station_code_SGU AND s.contaminant = p.contaminant
     AND s.organ IS NOT DISTINCT FROM p.organ AND s.unit = p.unit
GROUP BY s.station_code_SGU, s.contaminant, s.organ, s.unit, s.n_years
"""

OUTLIERS_SQL = f"""
WITH r AS (SELECT *, ln(value) AS x FROM ({_UNIT_ROWS}) u WHERE value > 0),
m AS (SELECT contaminant, unit, organ, median(x) AS med FROM r GROUP BY ALL),
d AS (SELECT r.*, m.med, abs(r.x - m.med) AS dev FROM r JOIN m ON r.contaminant = m.contaminant AND r.unit = m.unit
      AND r.organ IS NOT DISTINCT FROM m.organ),
mad AS (SELECT contaminant, unit, organ, median(dev) AS mad FROM d GROUP BY ALL)
SELECT d.specimen_ID, d.contaminant, d.unit, d.organ, d.value, (d.x - d.med) / (1.4826 * mad.mad) AS z
FROM d JOIN mad ON d.contaminant = mad.contaminant AND d.unit = mad.unit AND d.organ IS NOT DISTINCT FROM mad.organ
WHERE mad.mad > 0 AND abs((d.x - d.med) / (1.4826 * mad.mad)) > 3.5
"""

PAIRED_RATIOS_SQL = f"""
WITH r AS (
  SELECT s.*, {UNIT_CASE} AS unit, CASE s.art WHEN 'Abborre' THEN 'perch' WHEN 'Tanglake' THEN 'eelpout' END AS species_EN
  FROM ({STAGED}) s
  WHERE substance_group = 'PFAS' AND matvstd IS NULL AND value > 0 AND specimen_ID IS NOT NULL
), g AS (
  SELECT specimen_ID, species_EN, contaminant, unit, avg(value) FILTER (WHERE organ = 'MUSKEL') AS muscle,
         avg(value) FILTER (WHERE organ = 'LEVER') AS liver
  FROM r WHERE unit IS NOT NULL GROUP BY ALL
)
SELECT *, liver / muscle AS ratio FROM g WHERE muscle IS NOT NULL AND liver IS NOT NULL
"""

TISSUE_FACTORS_SQL = f"""
WITH p AS ({PAIRED_RATIOS_SQL}),
e AS (SELECT species_EN, contaminant, count(*) AS n_pairs, exp(avg(ln(ratio))) AS factor FROM p GROUP BY ALL HAVING count(*) >= 3),
g AS (SELECT species_EN, contaminant, avg(TC) AS given_factor FROM ({FACTORS_LONG}) f GROUP BY ALL)
SELECT e.species_EN, e.contaminant, e.n_pairs, e.factor, g.given_factor
FROM e LEFT JOIN g ON g.species_EN = e.species_EN AND g.contaminant = e.contaminant
"""

TISSUE_REGRESSION_SQL = f"""
WITH p AS (SELECT species_EN, contaminant, ln(muscle) AS x, ln(liver) AS y FROM ({PAIRED_RATIOS_SQL}) q),
a AS (SELECT species_EN, contaminant, count(*) AS n_pairs, covar_pop(y, x) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy,
             avg(x) AS mx, avg(y) AS my, min(x) = max(x) AS flat_x, min(y) = max(y) AS flat_y
      FROM p GROUP BY ALL HAVING count(*) >= 5)
SELECT species_EN, contaminant, n_pairs, CASE WHEN NOT flat_x THEN cxy / vx END AS slope,
       my - (CASE WHEN NOT flat_x THEN cxy / vx END) * mx AS intercept,
       CASE WHEN NOT flat_x AND NOT flat_y THEN cxy * cxy / (vx * vy) END AS r2
FROM a
"""

LINKAGE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT '0' || provkodoriginal AS a, '1' || rapportkodlabb AS b FROM analysis_results
  WHERE provkodoriginal IS NOT NULL AND rapportkodlabb IS NOT NULL
), d AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
walk(node, label) AS (
  SELECT DISTINCT a, a FROM d
  UNION
  SELECT d.b, w.label FROM walk w JOIN d ON d.a = w.node
), comp AS (SELECT node, min(label) AS component FROM walk GROUP BY node),
sizes AS (SELECT component, count(*) FILTER (WHERE node LIKE '0%') AS specimens,
                 count(*) FILTER (WHERE node LIKE '1%') AS samples FROM comp GROUP BY component)
SELECT substr(c.node, 2) AS provkodoriginal, substr(c.component, 2) AS component, s.specimens, s.samples
FROM comp c JOIN sizes s ON s.component = c.component WHERE c.node LIKE '0%'
"""


# --- pages ------------------------------------------------------------------

_GOOD_PAGE = (
    "http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' "
    "AND coalesce(json_type(body, '$.features') = 'ARRAY', false)"
)

_PROPS = [
    ("provkodoriginal", "VARCHAR"), ("provtagningsdatum", "VARCHAR"), ("nationellt_provplatsid", "VARCHAR"),
    ("provplatsnamn", "VARCHAR"), ("provplatstyp", "VARCHAR"), ("provplatsmiljo", "VARCHAR"), ("media", "VARCHAR"),
    ("provtagningssyfte", "VARCHAR"), ("art", "VARCHAR"), ("organ", "VARCHAR"), ("kon", "VARCHAR"),
    ("antal", "INTEGER"), ("rapportkodlabb", "VARCHAR"), ("ntlkemiparameterid", "VARCHAR"),
    ("matvardetal", "DOUBLE"), ("enhet", "VARCHAR"), ("matvstd", "VARCHAR"), ("matosakerhet", "DOUBLE"),
    ("analysinstrument", "VARCHAR"), ("analysmetod", "VARCHAR"), ("e", "DOUBLE"), ("n", "DOUBLE"),
]

LANDED_FEATURES_SQL = f"""
WITH g AS (SELECT page_id, body FROM result_pages WHERE {_GOOD_PAGE}),
f AS (SELECT page_id, unnest(json_extract(body, '$.features[*]')) AS feat FROM g)
SELECT page_id,
       TRY_CAST(regexp_extract(feat ->> '$.id', '\\.([+-]?[0-9]+)$', 1) AS BIGINT) AS feature_id,
       {', '.join(f"CAST(feat -> '$.properties' ->> '$.{n}' AS {t}) AS {n}" for n, t in _PROPS)}
FROM f
"""

PAGE_CHECKS_SQL = f"""
SELECT page_id, run_id, start_index, http_status, ({_GOOD_PAGE}) AS parsed,
       CASE WHEN {_GOOD_PAGE} THEN CAST(json_array_length(body, '$.features') AS INTEGER) END AS features,
       CASE WHEN ({_GOOD_PAGE}) AND json_extract(body, '$.numberReturned') IS NOT NULL
                 AND json_type(body, '$.numberReturned') <> 'NULL'
            THEN CAST(json_extract(body, '$.numberReturned') AS BIGINT) = json_array_length(body, '$.features') END AS count_consistent,
       CASE WHEN {_GOOD_PAGE} THEN json_array_length(body, '$.features') < page_limit END AS short_page
FROM result_pages
"""

FETCH_PROGRESS_SQL = f"""
WITH lim AS (SELECT run_id, max(page_limit) AS L FROM result_pages GROUP BY run_id),
good AS (SELECT r.run_id, r.start_index, r.requested_at, r.page_id, json_array_length(r.body, '$.features') AS size
         FROM result_pages r WHERE {_GOOD_PAGE}),
latest AS (SELECT run_id, start_index, arg_max(size, (requested_at, page_id)) AS size, min(size) AS min_size
           FROM good GROUP BY run_id, start_index),
grid AS (SELECT l.run_id, l.start_index FROM latest l JOIN lim USING (run_id) WHERE l.start_index % lim.L = 0),
cand AS (SELECT g.run_id, g.start_index + lim.L AS c FROM grid g JOIN lim USING (run_id) UNION SELECT run_id, 0 FROM lim),
gap AS (SELECT run_id, min(c) AS first_gap FROM cand WHERE (run_id, c) NOT IN (SELECT (run_id, start_index) FROM grid) GROUP BY run_id),
sh AS (SELECT l.run_id, min(l.start_index) AS first_short FROM latest l JOIN lim USING (run_id) WHERE l.min_size < lim.L GROUP BY l.run_id),
agg AS (SELECT run_id, count(*) AS offsets, sum(size) AS features FROM latest GROUP BY run_id)
SELECT lim.run_id, CAST(coalesce(agg.offsets, 0) AS BIGINT) AS offsets, CAST(coalesce(agg.features, 0) AS BIGINT) AS features,
       coalesce(sh.first_short < gap.first_gap, false) AS complete,
       CASE WHEN NOT coalesce(sh.first_short < gap.first_gap, false) THEN CAST(coalesce(gap.first_gap, 0) AS BIGINT) END AS next_start_index
FROM lim LEFT JOIN agg USING (run_id) LEFT JOIN gap USING (run_id) LEFT JOIN sh USING (run_id)
"""

MERGED_SOURCES_SQL = f"""
SELECT feature_id, fetched_at, CAST(NULL AS BIGINT) AS page_id, {', '.join(n for n, _ in _PROPS)} FROM analysis_results
UNION ALL
SELECT feature_id, CAST(NULL AS TIMESTAMPTZ) AS fetched_at, page_id, {', '.join(n for n, _ in _PROPS)}
FROM ({LANDED_FEATURES_SQL}) l
"""

# The lookup read back from CSV equals the table, with empty text as NULL.
LOOKUP_ROWS_SQL = """
SELECT nullif(contaminant, '') AS contaminant, nullif(substance_group, '') AS substance_group,
       nullif(contaminant_full_name, '') AS contaminant_full_name, nullif(contaminant_alt_name, '') AS contaminant_alt_name,
       nullif(CAS_number, '') AS CAS_number, nullif(UNIK_PARAMETERKOD, '') AS UNIK_PARAMETERKOD,
       nullif(SGU_Label, '') AS SGU_Label, nullif(NRM_PARAMETERKOD, '') AS NRM_PARAMETERKOD
FROM substance_lookup
"""

FETCH_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, CAST(year({SAMPLING_DATE}) AS INTEGER) AS sampling_year,
       count(*) AS rows
FROM analysis_results GROUP BY ALL
"""

# --- releases ------------------------------------------------------------------


RELEASE_CHANGES_SQL = f"""
WITH names AS (SELECT UNIK_PARAMETERKOD AS code, min(contaminant) AS contaminant FROM substance_lookup GROUP BY 1),
first_fetch AS (SELECT min(fetched_at) AS t0 FROM analysis_results),
known AS (
  SELECT *, release FROM analysis_results, first_fetch, (VALUES ('old'), ('new')) r(release)
  WHERE release = 'new' OR fetched_at <= t0 + INTERVAL 28 DAY
),
latest AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY release, feature_id ORDER BY fetched_at DESC) = 1),
released AS (
  SELECT l.*, n.contaminant FROM latest l JOIN names n ON n.code = l.ntlkemiparameterid
  WHERE art IN ('Abborre', 'Tanglake') AND provplatsmiljo = 'HAV-BRACKV' AND media = 'Biota'
    AND year(try_cast(substr(provtagningsdatum, 1, 10) AS DATE)) BETWEEN 2014 AND 2023
    AND provtagningssyfte NOT IN ('NMO', 'SCREENING', 'OVRIGT', 'KO')
    AND matvardetal IS NOT NULL AND NOT isnan(matvardetal)
),
compared AS (
  SELECT coalesce(b.feature_id, a.feature_id) AS feature_id,
    CASE WHEN a.feature_id IS NULL THEN 'added' WHEN b.feature_id IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
    CASE WHEN a.feature_id IS NULL OR b.feature_id IS NULL THEN []
      ELSE list_sort(list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in FEATURE_COLUMNS)}], lambda x: x IS NOT NULL)) END AS changed_columns,
    CASE WHEN b.feature_id IS NULL THEN a.contaminant ELSE b.contaminant END AS contaminant,
    a.matvardetal AS previous_value, b.matvardetal AS value
  FROM (SELECT * FROM released WHERE release = 'old') a FULL JOIN (SELECT * FROM released WHERE release = 'new') b USING (feature_id)
)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
"""
