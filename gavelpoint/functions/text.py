"""Text normalization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim
from pyspark.sql.types import StringType


def normalize_text(text: Column | str) -> Column:
    """Normalize ``text`` to Unicode NFC, lowercase it, trim it and collapse repeated spaces."""

    @pandas_udf(StringType())
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return regexp_replace(trim(lower(normalize_nfc(text))), " +", " ")
