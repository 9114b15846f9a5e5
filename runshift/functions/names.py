"""Normal form of experiment names, for finding names that only look alike.

Unicode NFC, surrounding white space removed, then lower-cased. Spark has no Unicode
normalisation function, so this is a vectorised pandas UDF over experiment names, which
are few compared with runs.
"""

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normalise(name):
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    return names.map(_normalise, na_action="ignore")
