"""The perimeter job: when was each (filter, family, body) scope last extracted?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from bomflow.operators.extraction import perimeter_latest_extraction
from bomflow.schemas import SCOPE_COLUMNS, TS_TEXT
from bomflow.sources.tables import require_columns


def perimeter(extract: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Latest extraction per scope with the run time: filterName, familyName, bodyName, timestampExtraction, processingTime.

    One scan of four columns, one parse and one partially aggregated shuffle on the scope.
    """
    require_columns(extract, SCOPE_COLUMNS + [TS_TEXT], "perimeter source")
    return perimeter_latest_extraction(extract, run_ts)
