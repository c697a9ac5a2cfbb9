"""Code-to-label mappings used by the silver layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CRM marital status codes and their labels; anything else is 'n/a'.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# CRM gender codes and their labels; full words are not codes, anything else is 'n/a'.
CRM_GENDER = {"F": "Female", "M": "Male"}
# CRM product line codes and their labels (capitalisation as published); else 'n/a'.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "other sales", "T": "touring"}
# ERP gender values and their labels; anything else is 'N/A' (upper case).
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
# Country spellings (compared trimmed and ignoring case) and their standard names.
COUNTRY_ALIASES = {"us": "United states", "usa": "United states", "de": "Germany"}


def decode(c: Column, mapping: dict[str, str], default: str) -> Column:
    """Map the trimmed, upper-cased code to its label; NULL and unknown give ``default``."""
    key = F.upper(F.trim(c))
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def standardize_country(c: Column, aliases: dict[str, str] = COUNTRY_ALIASES,
                        unknown: str = "n/a") -> Column:
    """Standard country name: aliases mapped, blank or NULL to ``unknown``, others trimmed."""
    key = F.lower(F.trim(c))
    expr = F.when(c.isNull() | (key == F.lit("")), F.lit(unknown))
    for alias, name in aliases.items():
        expr = expr.when(key == F.lit(alias), F.lit(name))
    return expr.otherwise(F.trim(c))
