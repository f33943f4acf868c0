"""CNPJ (14-digit company tax id) repair, validation and display.

The last two digits are mod-11 check digits, computed with array functions. They are interpreted,
so callers check each carrier once and not each of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_ID_LENGTH = 14
# Check-digit weights: the first over digits 1-12, the second over digits 1-13.
FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_tax_id(c: Column | str) -> Column:
    """Undo float damage: drop a trailing '.0', left-pad short non-empty ids with '0'.

    Values of 14 characters or more are unchanged (``lpad`` would truncate them);
    NULL stays NULL.
    """
    stripped = F.regexp_replace(_col(c), r"\.0$", "")
    return F.when(
        (F.length(stripped) > 0) & (F.length(stripped) < TAX_ID_LENGTH),
        F.lpad(stripped, TAX_ID_LENGTH, "0"),
    ).otherwise(stripped)


def _check_digit(digits: Column, weights: tuple[int, ...]) -> Column:
    """Mod-11 check digit over the first len(weights) digits of an int array."""
    products = F.zip_with(
        F.slice(digits, 1, len(weights)), F.array(*[F.lit(w) for w in weights]), lambda d, w: d * w
    )
    r = F.aggregate(products, F.lit(0), lambda acc, x: acc + x) % 11
    return F.when(r < 2, F.lit(0)).otherwise(11 - r)


def _valid_padded(p: Column) -> Column:
    digits = F.transform(F.split(p, ""), lambda ch: ch.cast("int"))
    return (
        (F.length(p) == TAX_ID_LENGTH)
        & ~p.rlike(r"^([0-9])\1{13}$")
        & (_check_digit(digits, FIRST_WEIGHTS) == F.element_at(digits, 13))
        & (_check_digit(digits, SECOND_WEIGHTS) == F.element_at(digits, 14))
    )


def is_valid_tax_id(c: Column | str) -> Column:
    """True when the id's digits (10-13 digits left-padded to 14) form a valid CNPJ.

    Punctuation is ignored; a single repeated digit, any other length, NULL and
    empty text are invalid. Never returns NULL. The padded digits are computed
    once and the checks run as array functions over them, which keeps the
    generated code small inside larger plans.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    n = F.length(digits)
    padded = F.when((n >= 10) & (n < TAX_ID_LENGTH), F.lpad(digits, TAX_ID_LENGTH, "0")).otherwise(digits)
    checked = F.transform(
        F.array(padded), lambda p: F.when(F.length(p) == TAX_ID_LENGTH, _valid_padded(p)).otherwise(F.lit(False))
    )
    return F.coalesce(F.element_at(checked, 1), F.lit(False))


def mask_tax_id(c: Column | str) -> Column:
    """'NN.NNN.NNN/NNNN-NN' for text that begins with 14 digits; '' for NULL or empty."""
    c = _col(c)
    masked = F.regexp_replace(c, r"^([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})([0-9]{2})", "$1.$2.$3/$4-$5")
    return F.coalesce(masked, F.lit(""))
