"""Column functions for names and e-mail addresses.

All of them are built from Spark's own expressions, so they run inside the
JVM and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of cased letters (upper, lower or title case), or a maximal run
# of anything else. Title-casing works run by run.
_CASED_RUN = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Capitalise every run of cased letters: ``o'neil`` -> ``O'Neil``.

    Spark's ``initcap`` only treats white space as a word break, which gives
    ``O'neil`` and ``Smith-jones``. Splitting the text into runs first and
    title-casing each run matches word title-casing: digits, apostrophes,
    hyphens, periods and commas are copied unchanged and end a run. Null stays
    null.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_CASED_RUN), 0)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )


def first_token(c: Column | str) -> Column:
    """Text before the first single space (the whole text if there is none)."""
    return F.substring_index(_col(c), " ", 1)


def last_token(c: Column | str) -> Column:
    """Text after the last single space (the whole text if there is none)."""
    return F.substring_index(_col(c), " ", -1)


def first_name(full_name: Column | str) -> Column:
    """First space-separated token of a full name, title-cased.

    Names are split naively on the space character: ``Lee, Ann`` gives
    ``Lee,`` and a leading space gives the empty string.
    """
    return title_case(first_token(full_name))


def last_name(full_name: Column | str) -> Column:
    """Last space-separated token of a full name, title-cased."""
    return title_case(last_token(full_name))


def has_at_sign(email: Column | str) -> Column:
    """The only e-mail test the loads apply: the text contains ``@``.

    Null is not valid; nothing is trimmed or case-folded.
    """
    return F.coalesce(F.instr(_col(email), "@") > 0, F.lit(False))


def is_role(role_col: Column | str, role: str) -> Column:
    """The mention's role is exactly ``role`` (null is no role)."""
    return F.coalesce(_col(role_col) == F.lit(role), F.lit(False))


def email_key(email: Column | str) -> Column:
    """Case-insensitive key of an address: lower-cased, never trimmed."""
    return F.lower(_col(email))
