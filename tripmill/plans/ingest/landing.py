"""Landing zone layout for published CSV files: `<root>/<taxi type>/<year>/<month>/...`.

Hive-style partition folder names, such as `year=2020`, are also supported.
"""

import re
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, make_date, regexp_extract

from tripmill.plans.ingest.months import Month
from tripmill.sources import files
from tripmill.sources.schemas import SERVICE_SCHEMAS

_MONTH_FOLDER_PATTERN = (
    rf"^(.*/(?:\w+=)?({'|'.join(SERVICE_SCHEMAS)})"
    r"/(?:\w+=)?(\d{4})"
    r"/(?:\w+=)?(0[1-9]|1[0-2]))/[^_.]"
)


def list_landed_months(spark: SparkSession, root: str) -> dict[Month, str]:
    """Map each service month to its folder, skipping folders with no non-hidden entries."""
    matches = (
        re.match(_MONTH_FOLDER_PATTERN, path)
        for path in files.glob(spark, f"{root}/*/*/*/*")
    )
    return {
        Month(taxi_type, date(int(year), int(month), 1)): folder
        for folder, taxi_type, year, month in (
            match.groups() for match in matches if match
        )
    }


def month_from_path(path_col: str) -> Column:
    """Extract the source month from a file path column."""
    year, month = (
        regexp_extract(path_col, _MONTH_FOLDER_PATTERN, group).cast("int")
        for group in (3, 4)
    )
    return make_date(year, month, lit(1))
