"""The stop test: does a ping name a destination?"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_stop(destination: Column) -> Column:
    """True when the destination is present and not made only of the letter ``u``.

    Leading and trailing lowercase ``u`` are removed before the emptiness
    test, so ``''``, ``'u'`` and ``'uu'`` are not stops while ``'U'``,
    ``' '`` and ``'universidad'`` are.  The destination itself is kept
    unchanged by callers; only the test strips.  NULL gives false.
    """
    return F.coalesce(F.length(F.btrim(destination, F.lit("u"))) > 0, F.lit(False))
