"""Hash keys built from several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for NULL inside a key, so that (NULL, 'a') and ('', 'a') get different keys.
NULL_MARK = "_null_"


def surrogate_key(*cols) -> Column:
    """MD5 hex of the columns' text joined by '-', NULL-safe: equal inputs give equal keys.

    The warehouse keys its tables by natural ids (card, entry, player and version
    ids); this key is for tables whose natural key spans several columns.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_MARK)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
