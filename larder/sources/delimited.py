"""Read and write CSV files that round-trip losslessly.

The dialect is RFC 4180 with a header in every file: quotes are escaped by doubling, nulls are empty
fields and empty strings are quoted. It is compatible with graph database bulk importers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.plans.scratch import observe_metrics

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
_ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str) -> int:
    """Write `df` as CSV to a new folder and return the row count."""
    df, observation = observe_metrics(df)
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(folder)
    return observation.get["rows"]


def read_csv(spark: SparkSession, schema: str, folder: str) -> DataFrame:
    """Read files written by `write_csv`, failing on a header or row that does not match `schema`."""
    # Spark maps an empty field to the null marker and then the marker to null. With the default
    # marker, the empty string, it would also convert quoted empty strings to null.
    null_marker = uuid.uuid4().hex
    return spark.read.options(**_CSV_OPTIONS).csv(
        folder,
        schema,
        multiLine=True,
        nullValue=null_marker,
        enforceSchema=False,
        mode="FAILFAST",
    )
