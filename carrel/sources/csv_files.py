"""Read and write CSV reports in UTF-8, with a header row in every part file and spreadsheet-compatible quoting."""

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With any other separator the writer would also rewrite the line breaks inside values.
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str, name: str) -> int:
    """Write ``df`` as CSV to ``folder/name``, overwriting any existing report, and return the row count.

    The output is a directory of part files. Reading them in filename order preserves the row order of ``df``.
    """
    if not re.fullmatch(r"\w[\w .-]*", name):
        raise ValueError(
            f"a report replaces a folder of its own, so it needs a plain name and not {name!r}"
        )
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(f"{folder}/{name}")
    return observation.get["rows"]


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV report. Without a schema, columns are strings named by the header. Empty strings are read as null."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        f"{folder}/{name}", schema
    )
