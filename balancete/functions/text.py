"""Text cleanup expressions.

Spark's ``trim`` removes only ASCII spaces, while filings pad keys and descriptions
with tabs, line breaks and no-break spaces. ``strip_ws`` removes every character
Python's ``str.isspace`` accepts, with one JVM regex, so it stays in codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace: ASCII controls \t \n \v \f \r, the separators
# U+001C..U+001F, NEL (U+0085) and every Unicode space separator (category Z).
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
_STRIP = rf"^{_WS}+|{_WS}+$"

# Every Latin letter that Unicode composes of a base letter and marks, with its base letter.
_LATIN = [chr(c) for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
_BASE = {c: base for c in _LATIN if (base := unicodedata.normalize("NFD", c)[0]) != c and base.isascii()}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.regexp_replace(_col(c), _STRIP, "")


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL (a CSV hop cannot tell the two apart)."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def fold_accents(c: Column | str) -> Column:
    """Lower-case and drop diacritics from Latin letters, so 'SAÚDE' equals 'saude'."""
    unmarked = F.regexp_replace(_col(c), r"\p{M}+", "")
    return F.lower(F.translate(unmarked, "".join(_BASE), "".join(_BASE.values())))


def fold_accents_py(text: str) -> str:
    """The same folding for a literal supplied by the caller."""
    unmarked = "".join(c for c in text if not unicodedata.category(c).startswith("M"))
    return unmarked.translate(str.maketrans(_BASE)).lower()


def like_to_regex(pattern: str) -> str:
    """Translate a SQL LIKE fragment ('%' any run, '_' any one char) into a Java regex.

    Every other character is literal, including backslash, so a search term needs
    no escaping. The result matches anywhere in the text (substring search).
    """
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isascii() and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "(?s)" + "".join(out)
