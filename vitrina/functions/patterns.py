"""The store's text patterns and whole-value matching.

Patterns are Java regular expressions evaluated by ``rlike``.  They are anchored with ``^`` and
``$``; the ``(?d)`` flag (UNIX_LINES) makes ``$`` match at the end or before one final ``\\n``
only, not before ``\\r`` or other line breaks.  ``\\d`` and ``\\s`` are ASCII classes in Java.
"""

from __future__ import annotations

from pyspark.sql import Column

# The store's patterns, as declared in its collection contracts:
# phone: optional "+" with a 1-3 digit prefix and an optional space or hyphen, then ten digits.
PHONE = r"^(\+\d{1,3}[- ]?)?\d{10}$"
# loose email (model version 1): any dotted ending.
EMAIL_LOOSE = r"^[A-Za-z\d.-]{1,}@[A-Za-z\d.-]{1,}[.][A-Za-z\d.-]{1,}$"
# strict email (model version 3): the ending is two or more letters.
EMAIL_STRICT = r"^[A-Za-z\d.-]+@[A-Za-z\d.-]+\.[A-Za-z]{2,}$"
# Mexican tax id (RFC): 3-4 capitals (or Ñ, &), six digits, three capitals or digits.
TAX_ID = r"^[A-ZÑ&]{3,4}\d{6}[A-Z0-9]{3}$"
# company name (model version 1): ASCII letters, digits and whitespace only.
COMPANY_NAME = r"^[a-zA-Z0-9\s]+$"
# date shape YYYY-MM-DD with no calendar check (model version 2 delivery dates).
DATE_SHAPE = r"^(\d{4})-(\d{2})-(\d{2})$"

# The four product states a product may be in.
PRODUCT_STATES = ("vendido", "devuelto", "defectuoso", "disponible")


def matches(s: Column, pattern: str) -> Column:
    """Whole-value match of string column ``s``; NULL when ``s`` is NULL."""
    return s.rlike("(?d)" + pattern)
