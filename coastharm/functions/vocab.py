"""Vocabulary recodes as literal map lookups.

Every recode is ``try_element_at(map, key)``: one JVM expression, no join and
no Python.  Matching is exact and case-sensitive; a NULL key finds nothing.
The dictionaries below are the harmonised vocabularies of the monitoring
service and are parameters of the functions that use them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Swedish species name -> scientific name, and -> English name.
SPECIES_LATIN = {"Abborre": "Perca fluviatilis", "Tanglake": "Zoarces viviparus"}
SPECIES_ENGLISH = {"Abborre": "perch", "Tanglake": "eelpout"}

# Service unit codes -> harmonised unit labels (same magnitude, so no rescale).
# tv = dry weight (dw), vv = wet weight (ww), lv = lipid weight (lw).
UNIT_CODES = {
    "ug.g-1.tv-1": "ug.g-1.dw-1",
    "mg.kg-1.tv-1": "ug.g-1.dw-1",
    "ng.g-1.vv-1": "ng.g-1.ww-1",
    "ug.kg-1.vv-1": "ng.g-1.ww-1",
    "mg.kg-1.vv-1": "ug.g-1.ww-1",
    "mg.kg-1.lv-1": "ug.g-1.lw-1",
    "ug.g-1.lv-1": "ug.g-1.lw-1",
    "ng.g-1.lv-1": "ng.g-1.lw-1",
    "ng.g-1.tv-1": "ng.g-1.dw-1",
    "pg.g-1.lv-1": "pg.g-1.lw-1",
    "pg.g-1.vv-1": "pg.g-1.ww-1",
}

# Tissue codes of the service (upper case) and of the city sheet (lower case).
ORGAN_CODES = {"LEVER": "Liver", "MUSKEL": "Muscle"}
SHEET_TISSUES = {"lever": "Liver", "muskel": "Muscle"}

# One-letter sex codes; U (unknown) deliberately maps to nothing.
SEX_CODES = {"M": "Male", "F": "Female", "X": "Mixed", "H": "Hermaphrodite", "I": "Immature"}

# Site-type codes; the harmonised table stores them in its laboratory column.
SITE_TYPES = {
    "PaverkadMiljo": "Impacted",
    "Ej_bedomd_okand": "Unknown",
    "Bakgrund": "Reference",
    "Punktkalla": "Point source",
    "LokalBakgrund": "Impacted background",
    "Industrihamn": "Industrial harbour",
}

# Short harbour station names and their qualified names.
STATION_ALIASES = {"Sa1": "Oxelosund_Sa1", "Da1": "Oxelosund_Da1", "Ha1": "Oxelosund_Ha1"}

# Censoring flag -> detection-limit label; a NULL flag means a measured value.
FLAG_LABELS = {"q": "<LOQ", "b": "<LOD", "Ja": ">LOD, <LOQ"}
MEASURED_LABEL = ">LOQ"
CENSORING_FLAGS = ("q", "b", "Ja")

# Sheet header unit and weight basis -> harmonised unit label.
HEADER_UNITS = {
    ("µg/kg", "vv"): "ng.g-1.ww-1",
    ("ng/g", "vv"): "ng.g-1.ww-1",
    ("µg/kg", "lipid"): "ng.g-1.lw-1",
    ("ng/g", "lipid"): "ng.g-1.lw-1",
}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_lookup(key: Column | str, table: Mapping[str, str]) -> Column:
    """Exact lookup of ``key`` in a literal map; NULL when absent."""
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _as_col(key))


def map_or_keep(key: Column | str, table: Mapping[str, str]) -> Column:
    """Exact lookup that passes unmatched values (and NULL) through."""
    key = _as_col(key)
    return F.coalesce(map_lookup(key, table), key)


def species_latin(art: Column | str, table: Mapping[str, str] = SPECIES_LATIN) -> Column:
    return map_lookup(art, table)


def species_english(art: Column | str, table: Mapping[str, str] = SPECIES_ENGLISH) -> Column:
    return map_lookup(art, table)


def unit_label(enhet: Column | str, table: Mapping[str, str] = UNIT_CODES) -> Column:
    return map_lookup(enhet, table)


def organ_name(organ: Column | str, table: Mapping[str, str] = ORGAN_CODES) -> Column:
    """Service tissue code to organ name; unknown codes pass through."""
    return map_or_keep(organ, table)


def sheet_organ(tissue: Column | str, table: Mapping[str, str] = SHEET_TISSUES) -> Column:
    """Sheet tissue word to organ name; unknown words give NULL."""
    return map_lookup(tissue, table)


def sex_name(kon: Column | str, table: Mapping[str, str] = SEX_CODES) -> Column:
    return map_lookup(kon, table)


def site_type(code: Column | str, table: Mapping[str, str] = SITE_TYPES) -> Column:
    return map_lookup(code, table)


def station_alias(name: Column | str, table: Mapping[str, str] = STATION_ALIASES) -> Column:
    return map_or_keep(name, table)


def header_unit(
    unit: Column | str,
    basis: Column | str,
    table: Mapping[tuple[str, str], str] = HEADER_UNITS,
) -> Column:
    """Map a decoded (unit, basis) pair to a harmonised unit; else NULL."""
    joined = {f"{u}\u0000{b}": v for (u, b), v in table.items()}
    return map_lookup(F.concat(_as_col(unit), F.lit("\u0000"), _as_col(basis)), joined)


def loq_lod_label(flag: Column | str) -> Column:
    """Detection-limit label from the service flag (NULL flag: measured)."""
    flag = _as_col(flag)
    return F.when(flag.isNull(), F.lit(MEASURED_LABEL)).otherwise(map_lookup(flag, FLAG_LABELS))


def censored_from_flag(flag: Column | str) -> Column:
    """True exactly for the three censoring flags; never NULL."""
    return F.coalesce(_as_col(flag).isin(*CENSORING_FLAGS), F.lit(False))
