"""Primary keys for statement lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column) -> Column:
    """Hash the columns into a deterministic 43-character URL-safe base64 key that is stable across reloads.

    Each value is length-prefixed before hashing, so ``("ab", "c")`` and ``("a", "bc")`` produce different keys.
    """
    fields = []
    for col in cols:
        text = col.cast("string")
        fields += [F.coalesce(F.octet_length(text).cast("string"), F.lit("null")), text]
    key = F.substring(F.base64(F.unhex(F.sha2(F.concat_ws(":", *fields), 256))), 1, 43)
    return F.replace(F.replace(key, F.lit("+"), F.lit("-")), F.lit("/"), F.lit("_"))
