"""Column expressions shared by the warehouse jobs.

Every function takes and returns ``Column`` objects built from Spark
built-ins, so the expressions stay inside whole-stage code generation.
"""

from cairn.functions.codes import (COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS,
                                   PRODUCT_LINE, decode, standardize_country)
from cairn.functions.dates import (CUSTOMER_DATE_FORMAT, ISO_DATE_FORMAT, NUMERIC_DATE_FORMAT,
                                   null_after, parse_number_date, parse_text_date)
from cairn.functions.guards import int_or_fail, text_or_fail
from cairn.functions.measures import repair_sales_measures, round_half_away
from cairn.functions.text import (fold, has_outer_spaces, is_blank, remove_all,
                                  split_product_key, strip_prefix_ci, trim_blank)

__all__ = [
    "COUNTRY_ALIASES", "CRM_GENDER", "CUSTOMER_DATE_FORMAT", "ERP_GENDER", "ISO_DATE_FORMAT",
    "MARITAL_STATUS", "NUMERIC_DATE_FORMAT", "PRODUCT_LINE", "decode", "fold",
    "has_outer_spaces", "int_or_fail", "is_blank", "null_after", "parse_number_date",
    "parse_text_date", "remove_all", "repair_sales_measures", "round_half_away",
    "split_product_key", "standardize_country", "strip_prefix_ci", "text_or_fail",
    "trim_blank",
]
