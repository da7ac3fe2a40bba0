"""Case- and accent-insensitive matching of composed or decomposed text, using Spark's Unicode collation.

As in a database, the collation also treats other letter variants as equal, such as ``đ`` and ``d`` or ``ß`` and ``ss``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import collate, contains, lit


def contains_normalized(text: Column, keyword: str) -> Column:
    """Check whether the text contains the literal keyword, ignoring case and accents."""
    return contains(collate(text, "UNICODE_CI_AI"), lit(keyword))


def equals_normalized(text: Column, target: str) -> Column:
    """Check whether the text equals ``target``, ignoring case, accents and trailing spaces."""
    return collate(text, "UNICODE_CI_AI_RTRIM") == target
