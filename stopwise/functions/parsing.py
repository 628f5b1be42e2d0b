"""Positional parsing of ``;``-separated ping lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of a ping line.
SEPARATOR = ";"

# Characters a tick may start with, once surrounding spaces are removed.
TICK_FIRST = ["+", "-", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9"]


def line_fields(value: Column) -> Column:
    """Split a line at every separator, keeping empty fields.

    ``split`` with limit -1 keeps a trailing empty field, so ``"a;b;"`` has
    three fields.  A NULL line gives a NULL array.
    """
    return F.split(value, SEPARATOR, -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (from 0) of a split line, NULL when the line is shorter."""
    return F.get(parts, index)


def tick_from_text(text: Column) -> Column:
    """Read a tick as a 64-bit integer.

    Surrounding spaces and one leading sign are accepted; decimals, letters,
    an empty field, other whitespace and values out of the 64-bit range
    give NULL.  The text must start with a sign or digit and end with a
    digit once spaces are removed, which rules out the tabs and control
    characters the cast itself would trim; the cast rejects the rest.
    This costs two one-character tests instead of a regular expression.
    """
    core = F.btrim(text, F.lit(" "))
    shape = F.substring(core, 1, 1).isin(*TICK_FIRST) & F.substring(core, -1, 1).between("0", "9")
    return F.when(shape, core.try_cast("bigint"))
