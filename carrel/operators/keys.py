"""Match records against staff-supplied keys: record numbers, barcodes, addresses and phone numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carrel.functions import literal
from carrel.functions.filters import equal_to
from carrel.functions.text import normalize_text, has_text, to_record_id
from carrel.operators.joins import skew_join
from carrel.sources.tables import Tables

# A short list, or a DataFrame of any size with a key_text column.
Keys = Sequence[str] | Sequence[int] | DataFrame


def get_key_list(tables: Tables, kind: str) -> DataFrame:
    """Return the keys of the given kind from the ``key_lists`` table."""
    return tables["key_lists"].where(equal_to("key_kind", kind))


def read_keys(spark: SparkSession, path: str) -> DataFrame:
    """Read keys, one per line, from a text file or a directory of text files."""
    return spark.read.text(path).toDF("key_text")


def parse_record_ids(spark: SparkSession, keys: Keys, column: str) -> DataFrame:
    """Parse the keys into record ids in ``column``. Keys that are not valid record numbers become null."""
    return _keys_to_dataframe(spark, keys).selectExpr(
        f"{to_record_id('key_text')} AS {column}"
    )


def match_ids(records: DataFrame, column: str, keys: Keys) -> DataFrame:
    """Return the records whose own id is in ``keys``. Keys that are not valid record numbers are ignored."""
    return records.join(
        parse_record_ids(records.sparkSession, keys, column).distinct(),
        column,
        "left_semi",
    )


def match_text(records: DataFrame, column: str, keys: Keys) -> DataFrame:
    """Return the records whose text is in ``keys``, ignoring case and trailing spaces. Blank keys never match."""
    keys_df = _keys_to_dataframe(records.sparkSession, keys).where(has_text("key_text"))
    normalized_df = keys_df.selectExpr(
        f"{normalize_text('key_text')} AS _key"
    ).distinct()
    return skew_join(
        records.selectExpr("*", f"{normalize_text(column)} AS _key"),
        normalized_df,
        "_key",
        "left_semi",
    ).drop("_key")


def _keys_to_dataframe(spark: SparkSession, keys: Keys) -> DataFrame:
    if isinstance(keys, DataFrame):
        return keys
    if isinstance(keys, str):
        raise TypeError("give keys as a list or a DataFrame, not as one text")
    key_literals = ", ".join(literal(str(key)) for key in keys if key is not None)
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode(CAST(array({key_literals}) AS array<string>)) AS key_text"
    )
