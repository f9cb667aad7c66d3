"""Schemas of the inputs and of the harmonised output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from coastharm.functions.text import dedupe_headers, plain_name

# The 22 measurement fields a feature of the monitoring service carries.
FEATURE_FIELDS: list[tuple[str, T.DataType]] = [
    ("provkodoriginal", T.StringType()),
    ("provtagningsdatum", T.StringType()),
    ("nationellt_provplatsid", T.StringType()),
    ("provplatsnamn", T.StringType()),
    ("provplatstyp", T.StringType()),
    ("provplatsmiljo", T.StringType()),
    ("media", T.StringType()),
    ("provtagningssyfte", T.StringType()),
    ("art", T.StringType()),
    ("organ", T.StringType()),
    ("kon", T.StringType()),
    ("antal", T.IntegerType()),
    ("rapportkodlabb", T.StringType()),
    ("ntlkemiparameterid", T.StringType()),
    ("matvardetal", T.DoubleType()),
    ("enhet", T.StringType()),
    ("matvstd", T.StringType()),
    ("matosakerhet", T.DoubleType()),
    ("analysinstrument", T.StringType()),
    ("analysmetod", T.StringType()),
    ("e", T.DoubleType()),
    ("n", T.DoubleType()),
]
FEATURE_COLUMNS = [name for name, _ in FEATURE_FIELDS]

# Delivered feature table: id, fetch time and the 22 fields.
DELIVERED_COLUMNS = ["feature_id", "fetched_at"] + FEATURE_COLUMNS

# The harmonised long table, in order (used when no target table is given).
DEFAULT_TARGET: list[tuple[str, str]] = [
    ("specimen_ID", "string"),
    ("sample_ID", "string"),
    ("year", "int"),
    ("month", "string"),
    ("day", "string"),
    ("date", "date"),
    ("season", "string"),
    ("station_name", "string"),
    ("station_code_SGU", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("laboratory", "string"),
    ("class", "string"),
    ("species", "string"),
    ("species_EN", "string"),
    ("sex", "string"),
    ("organ", "string"),
    ("number_individuals", "int"),
    ("contaminant", "string"),
    ("substance_group", "string"),
    ("contaminant_code_SGU", "string"),
    ("CAS_number", "string"),
    ("value", "double"),
    ("unit", "string"),
    ("uncertainty", "double"),
    ("LOQ_LOD", "string"),
    ("is_censored", "boolean"),
    ("fat_percentage", "double"),
    ("dry_weight_percentage", "double"),
    ("analysinstrument", "string"),
    ("analysmetod", "string"),
]

# Headers of the city fish sheet, in sheet order (57 columns).  The two
# coordinate columns share one header.
CITY_SHEET_HEADERS: list[str] = [
    "Lokal", "Vattenförekomst", "Art", "Poolat prov Ja/Nej",
    "SWEREF 99 18 00", "SWEREF 99 18 00", "År", "Fångstdatum", "Notering",
    "Antal fiskar i poolat prov", "Fetthalt muskel %",
    "PCB28 µg/kg vv muskel", "PCB52 µg/kg vv muskel", "PCB101 µg/kg vv muskel",
    "PCB118 µg/kg vv muskel", "PCB138 µg/kg vv muskel", "PCB153 µg/kg vv muskel",
    "PCB180 µg/kg vv muskel", "SummaPCB7 µg/kg vv muskel", "SummaPCB6_lipidnorm (MB) muskel",
    "PBDE28 µg/kg vv muskel", "PBDE47 µg/kg vv muskel", "PBDE99 µg/kg vv muskel",
    "PBDE100 µg/kg vv muskel", "PBDE153 µg/kg vv muskel", "PBDE154 µg/kg vv muskel",
    "PBDE209 µg/kg vv muskel", "Fetthalt lever %",
    "PCB 28 ng/g lipid muskel", "PCB 52 ng/g lipid muskel", "PCB 101 ng/g lipid muskel",
    "PCB 118 ng/g lipid muskel", "PCB 138 ng/g lipid muskel", "PCB 153 ng/g lipid muskel",
    "PCB180 ng/g lipid muskel", "PBDE 47* ng/g lipid muskel", "PBDE 99* ng/g lipid muskel",
    "PBDE-153* ng/g lipid muskel", "PBDE-209* ng/g lipid muskel", "HBCD* ng/g lipid muskel",
    "Dioxin-TEQ pg/g lipid muskel", "HBCD µg/kg vv muskel",
    "PFOS (MB) µg/kg vv muskel", "PFOS µg/kg vv lever", "PFOA µg/kg vv lever",
    "PFNA µg/kg vv lever", "PFDA µg/kg vv lever", "PFHxS µg/kg vv lever",
    "PFUnDA ug/kg vv lever", "PFBS µg/kg vv muskel", "Cd µg/kg vv lever",
    "Pb mg/kg vv lever", "Cu mg/kg vv lever", "TBT µg/kg vv muskel",
    "Kvicksilver (MB) µg/kg vv muskel",
    "Längd medel cm", "Vikt medel g",
]

# The sheet is read with these 1-based positions as text; all others are numbers.
CITY_SHEET_TEXT_POSITIONS = (1, 2, 3, 4, 9)

# Name of the sheet that holds the fish samples in the city workbooks.
CITY_SHEET_NAME = "miljogifter_fisk_2010_2023"

# Name of the factor sheet in the tissue-conversion workbooks.
FACTOR_SHEET_NAME = "HELCOM"
FACTOR_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("contaminant", T.StringType()),
        T.StructField("perch", T.DoubleType()),
        T.StructField("eelpout", T.DoubleType()),
    ]
)


def city_sheet_columns() -> list[str]:
    """Column names of the fish sheet, derived from its headers."""
    return [plain_name(h) for h in dedupe_headers(CITY_SHEET_HEADERS)]


def header_of_column() -> dict[str, str]:
    """Fish-sheet column name -> the sheet header it stands for."""
    return dict(zip(city_sheet_columns(), CITY_SHEET_HEADERS))


def city_sheet_schema() -> T.StructType:
    fields = []
    for pos, name in enumerate(city_sheet_columns(), start=1):
        dtype = T.StringType() if pos in CITY_SHEET_TEXT_POSITIONS else T.DoubleType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def feature_schema(with_ids: bool = True) -> T.StructType:
    fields = [T.StructField(n, t, True) for n, t in FEATURE_FIELDS]
    if with_ids:
        fields = [
            T.StructField("feature_id", T.LongType(), True),
            T.StructField("fetched_at", T.TimestampType(), True),
        ] + fields
    return T.StructType(fields)


def target_from_table(target_columns: DataFrame) -> list[tuple[str, str]]:
    """Read the (small, fixed) target schema table into (name, type) pairs.

    The table describes the output schema, 31 rows, so it is read on the
    driver like any other schema definition.
    """
    rows = target_columns.orderBy("position").select("column_name", "spark_type").collect()
    return [(r["column_name"], r["spark_type"]) for r in rows]
