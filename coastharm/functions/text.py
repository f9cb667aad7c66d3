"""Text expressions: sheet header decoding, analyte names, specimen ids.

A city sheet header reads ``<analyte> <unit> <basis> <tissue>``, for example
``PCB 28 ng/g lipid muskel``.  Decoding works on white-space tokens: the last
token is the tissue, the one before it the weight basis, and the unit ends
the third-to-last token.  Patterns carry ``(?U)`` so that ``\\s`` also covers
non-breaking and other Unicode spaces.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units recognised in sheet headers (the micro sign is U+00B5).
HEADER_UNIT_PATTERN = "(mg/kg|µg/kg|ug/kg|ng/g|pg/g|ng/kg)"

# Analytes renamed before normalisation.
ANALYTE_ALIASES = {"Kvicksilver (MB)": "Hg", "PFOS (MB)": "PFOS"}

# Upper-casing turns mercury into HG; only this one is restored.
RESTORED_CASE = {"HG": "Hg"}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tokens(header: Column) -> Column:
    trimmed = F.regexp_replace(header, r"(?U)^\s+|\s+$", "")
    return F.split(trimmed, r"(?U)\s+")


def header_tissue(header: Column | str) -> Column:
    """Last white-space token of a header."""
    return F.element_at(_tokens(_as_col(header)), -1)


def header_basis(header: Column | str) -> Column:
    """Second-to-last token; NULL for a one-token header."""
    toks = _tokens(_as_col(header))
    return F.when(F.size(toks) >= 2, F.element_at(toks, -2))


def _third_last(header: Column) -> Column:
    toks = _tokens(header)
    return F.when(F.size(toks) >= 3, F.element_at(toks, -3))


def header_unit(header: Column | str) -> Column:
    """Unit ending the third-to-last token, or NULL."""
    return F.regexp_substr(_third_last(_as_col(header)), F.lit(HEADER_UNIT_PATTERN + "$"))


def header_analyte(header: Column | str) -> Column:
    """Text before the unit token when that token is exactly a unit, else the header."""
    h = _as_col(header)
    third = _third_last(h)
    stripped = F.regexp_replace(
        h, r"(?U)\s+" + HEADER_UNIT_PATTERN + r"\s+\S+\s+\S+\s*$", ""
    )
    stripped = F.regexp_replace(stripped, r"(?U)^\s+|\s+$", "")
    return F.when(third.rlike("^" + HEADER_UNIT_PATTERN + "$"), stripped).otherwise(h)


def normalize_analyte(analyte: Column | str, aliases: dict[str, str] = ANALYTE_ALIASES) -> Column:
    """Harmonised contaminant name of a sheet analyte.

    Aliases first (mercury and the PFOS variant), then spaces, ``*`` and
    ``-`` are removed and letters upper-cased, ``HG`` is restored to ``Hg``,
    and a leading ``PCB``/``PBDE`` before a digit becomes ``CB``/``BDE``.
    """
    a = _as_col(analyte)
    pairs = []
    for k, v in aliases.items():
        pairs += [F.lit(k), F.lit(v)]
    aliased = F.coalesce(F.try_element_at(F.create_map(*pairs), a), a)
    squeezed = F.upper(F.regexp_replace(aliased, r"[ *\-]", ""))
    restored = squeezed
    for k, v in RESTORED_CASE.items():
        restored = F.when(restored == F.lit(k), F.lit(v)).otherwise(restored)
    out = F.regexp_replace(restored, r"^PCB(?=[0-9])", "CB")
    return F.regexp_replace(out, r"^PBDE(?=[0-9])", "BDE")


def station_year_id(station: Column | str, year: Column | str) -> Column:
    """``<station>_<year>`` with the year as integer text, ``NA`` when NULL."""
    y = F.coalesce(_as_col(year).cast("bigint").cast("string"), F.lit("NA"))
    return F.concat(F.coalesce(_as_col(station), F.lit("NA")), F.lit("_"), y)


def plain_name(header: str) -> str:
    """Column name of a sheet header: plain lower-case ASCII with underscores.

    Lower case, then ``µ`` becomes ``u``, ``å``/``ä`` become ``a`` and ``ö``
    becomes ``o``; every run of other characters than a-z and 0-9 becomes
    one underscore, and leading or trailing underscores are dropped.
    """
    s = header.lower()
    s = s.replace("µ", "u").replace("μ", "u")
    s = s.replace("å", "a").replace("ä", "a").replace("ö", "o")
    s = unicodedata.normalize("NFC", s)
    s = re.sub(r"[^a-z0-9]+", "_", s)
    return s.strip("_")


def dedupe_headers(headers: list[str | None]) -> list[str | None]:
    """Append ``...N`` (N the 1-based position) to every copy of a repeated header."""
    counts: dict[str, int] = {}
    for h in headers:
        if h is not None:
            counts[h] = counts.get(h, 0) + 1
    return [
        (f"{h}...{i}" if h is not None and counts[h] > 1 else h)
        for i, h in enumerate(headers, start=1)
    ]
