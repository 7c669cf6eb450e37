"""Text normalisation of sheet labels and cell values as Spark Column expressions.

Two forms are used throughout: the display form (white-space runs collapsed to
one space and trimmed) and the match form (display form with accents removed,
Đ/đ folded to d and lower-cased), which is how header labels are compared.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrisk import spec

_WS_RUN = r"(?U)\s+"
_EDGE_WS = r"(?U)^\s+|\s+$"
_COMBINING = r"\p{M}+"
# Decimal text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


@lru_cache(maxsize=1)
def accent_fold_table() -> tuple[str, str]:
    """Characters whose compatibility decomposition is one base letter plus marks.

    Built from the Unicode database over the Latin blocks that carry Vietnamese
    letters, so every precomposed vowel maps to its bare letter. Đ and đ have no
    decomposition and are added by hand.
    """
    src: list[str] = []
    dst: list[str] = []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(x for x in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    src += ["Đ", "đ"]
    dst += ["D", "d"]
    return "".join(src), "".join(dst)


def collapse_ws(c: Column) -> Column:
    """Display form: every white-space run (Unicode-aware) becomes one space; trimmed."""
    return F.regexp_replace(F.regexp_replace(c, _WS_RUN, " "), _EDGE_WS, "")


def trim_ws(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (tabs, newlines, no-break space)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def match_form(c: Column) -> Column:
    """Match form of a label: collapsed, accents and marks removed, Đ/đ to d, lower case.

    A null label gives the empty string, so it never equals a real header.
    """
    src, dst = accent_fold_table()
    folded = F.translate(collapse_ws(c), src, dst)
    return F.coalesce(F.lower(F.regexp_replace(folded, _COMBINING, "")), F.lit(""))


def normalize_exchange(c: Column, aliases: dict[str, str] | None = None) -> Column:
    """Exchange code: trimmed, upper-cased, aliases (HSX) folded to their exchange (HOSE)."""
    aliases = spec.EXCHANGE_ALIASES if aliases is None else aliases
    up = F.upper(trim_ws(c))
    out = up
    for alias, target in aliases.items():
        out = F.when(up == F.lit(alias), F.lit(target)).otherwise(out)
    return out


def is_blank(c: Column) -> Column:
    """A cell is blank when nothing is stored (null) or it holds the empty string."""
    return c.isNull() | (c == F.lit(""))


def is_decimal_text(c: Column) -> Column:
    """True for plain decimal text such as ``-12``, ``1234.0`` or ``.5``; junk is false."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: Column) -> Column:
    """Decimal text as a double; anything else (junk, blank, ``inf``, ``12d``) is null.

    ``try_cast`` alone accepts ``NaN``, ``inf`` and Java suffixes like ``12d``, so the
    pattern guards it and no NaN ever enters a table.
    """
    return F.when(is_decimal_text(c), c.try_cast("double"))


def header_year(header: Column) -> Column:
    """Year of a value header: the four digits after the first ``Năm:`` (spaces allowed)."""
    txt = collapse_ws(header)
    pattern = spec.YEAR_MARKER + r"\s*([0-9]{4})"
    return F.when(txt.rlike(pattern), F.regexp_extract(txt, pattern, 1).try_cast("int"))


def header_indicator(header: Column) -> Column:
    """Indicator caption of a value header.

    The collapsed header is cut before the first marker present, tried in priority
    order: consolidated scope, separate scope, quarter marker, year marker.
    """
    txt = collapse_ws(header)
    markers = [f" {spec.SCOPE_CONSOLIDATED} ", f" {spec.SCOPE_SEPARATE} ",
               f" {spec.QUARTER_MARKER}", f" {spec.YEAR_MARKER}"]
    out = txt
    for m in reversed(markers):
        out = F.when(F.instr(txt, m) > 0, F.substring_index(txt, m, 1)).otherwise(out)
    return out


def header_scope(header: Column) -> Column:
    """Scope word the header holds first: consolidated, separate, or null for neither."""
    txt = collapse_ws(header)
    pc = F.instr(txt, spec.SCOPE_CONSOLIDATED)
    ps = F.instr(txt, spec.SCOPE_SEPARATE)
    return (
        F.when((pc > 0) & ((ps == 0) | (pc < ps)), F.lit(spec.SCOPE_CONSOLIDATED))
        .when(ps > 0, F.lit(spec.SCOPE_SEPARATE))
    )


def indicator_kind(indicator: Column, keywords: list[str] | None = None) -> Column:
    """'flow' when the upper-cased caption holds an accented flow keyword, else 'stock'."""
    keywords = spec.FLOW_KEYWORDS if keywords is None else keywords
    up = F.upper(indicator)
    hit = F.lit(False)
    for k in keywords:
        hit = hit | (F.instr(up, k) > 0)
    return F.when(hit, F.lit("flow")).otherwise(F.lit("stock"))
