"""Column expressions shared by the operators.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a requested matchup id: space, tab, CR, LF.
ID_PADDING = " \t\r\n"

# A valid matchup id: three non-empty runs of ASCII digits joined by '_',
# optionally followed by further '_' parts that are ignored.
VALID_ID_PATTERN = r"(?s)^[0-9]+_[0-9]+_[0-9]+(_.*)?\z"

# Venue codes the winner's location may take, compared exactly.
VENUE_CODES = ("H", "A", "N")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seed_number(seed: str | Column) -> Column:
    """Integer value of the first run of ASCII digits in a seed ('W01' -> 1).

    Null when the seed is null or has no digit ('TBD').
    """
    digits = F.regexp_extract(col_(seed), "([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def matchup_id(season: str | Column, team_a: str | Column, team_b: str | Column) -> Column:
    """The key '<Season>_<team_a>_<team_b>' in plain decimal."""
    return F.concat_ws(
        "_", col_(season).cast("string"), col_(team_a).cast("string"), col_(team_b).cast("string")
    )


def reverse_venue(loc: str | Column) -> Column:
    """The other side's venue: H and A swap, N stays, anything else is null."""
    c = col_(loc)
    return F.when(c == "H", "A").when(c == "A", "H").when(c == "N", "N")


def home_flag(loc: str | Column) -> Column:
    """1 if the venue is exactly 'H', else 0 (also when it is null)."""
    return col_(loc).eqNullSafe(F.lit("H")).cast("int")


def trim_id(raw: str | Column) -> Column:
    """A requested id with surrounding spaces, tabs, CRs and LFs removed."""
    return F.trim(col_(raw), F.lit(ID_PADDING))


def is_valid_id(trimmed: str | Column) -> Column:
    """Whether a trimmed id has three leading '_' parts of ASCII digits."""
    return F.coalesce(col_(trimmed).rlike(VALID_ID_PATTERN), F.lit(False))


def id_part(trimmed: str | Column, index: int, dtype: str) -> Column:
    """The ``index``-th '_' part of an id as an integer of type ``dtype``; null if absent."""
    return F.get(F.split(col_(trimmed), "_"), index).try_cast(dtype)
