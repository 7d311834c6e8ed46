"""Strict reading of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Field of the entry that closes the list.
END = "end_of_text"


def json_object(text: Column, schema: str) -> Column:
    """``text`` as one JSON object of ``schema``, a DDL struct type, or null.

    Spark alone also takes single quotes and numbers like NaN, and ignores what
    follows the object.  So the text is read as the first entry of a list whose
    second and last entry holds the text's own hash.  Text that ends the list
    early, or adds entries to it, can't bring that hash along.
    """
    mark = F.sha2(text, 256)
    rows = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":"'), mark, F.lit('"}]')),
                       f"array<{schema.rstrip()[:-1]}, {END}: string>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(rows) == 2) & (F.get(rows, 1)[END] == mark), F.get(rows, 0))
