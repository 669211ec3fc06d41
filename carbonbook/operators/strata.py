"""Tables with a short key in place of the classifier values, for results that have no classifiers.

Classifier values may be long texts, which every shuffle would carry with each row. Landscape totals only need to
know which locations have equal values, so a key for each different set of values is enough.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from carbonbook.functions.labels import q
from carbonbook.sources.star import StarTables

KEY = "_cb_stratum"


def stratum_key(classifiers: list[str]) -> Column:
    """A key that is equal exactly for equal classifier values, nulls included: the MD5 of the values and their lengths."""
    values = [F.coalesce(F.concat(F.length(q(c).cast("string")), F.lit(":"), q(c).cast("string")), F.lit("-"))
              for c in classifiers]
    return F.base64(F.unhex(F.md5(F.concat(F.lit(""), *values))))


def keyed(star: StarTables) -> StarTables:
    """The same tables with the stratum key as their only classifier."""
    sets = star.classifiersetdimension.select(*star.part, "id", stratum_key(star.classifiers).alias(KEY))
    return replace(star, tables={**star.tables, "classifiersetdimension": sets}, classifiers=[KEY])
