"""Column expressions for the filing domain: text cleanup, amounts, dates, tax ids."""

from balancete.functions.amounts import parse_locale_amount, parse_plain_amount
from balancete.functions.dates import parse_period, period_label
from balancete.functions.money import format_brl
from balancete.functions.quarters import detect_quarter, folder_year, quarter_start
from balancete.functions.tax_ids import is_valid_tax_id, mask_tax_id, repair_tax_id
from balancete.functions.text import blank_to_null, fold_accents, like_to_regex, strip_ws

__all__ = [
    "parse_locale_amount",
    "parse_plain_amount",
    "parse_period",
    "period_label",
    "format_brl",
    "detect_quarter",
    "folder_year",
    "quarter_start",
    "is_valid_tax_id",
    "mask_tax_id",
    "repair_tax_id",
    "blank_to_null",
    "fold_accents",
    "like_to_regex",
    "strip_ws",
]
