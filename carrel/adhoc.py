"""Ad hoc Spark SQL queries for cases that the built-in reports do not cover."""

import re

from pyspark.sql import DataFrame

from carrel.functions import Value
from carrel.reports.audit import transaction_data
from carrel.reports.catalogue import bib_item_counts, marc_fields
from carrel.sources.schemas import SCHEMAS
from carrel.sources.tables import Tables

VIEWS = {
    "bib_item_counts": bib_item_counts,
    "marc_fields": marc_fields,
    "transaction_data": transaction_data,
}


def run_query(query: str, tables: Tables, /, **parameters: Value) -> DataFrame:
    """Run a query against the tables and ``VIEWS``, binding ``parameters`` to its ``:name`` markers.

    Only tables and views named in the query are loaded. They remain registered as temporary views afterwards.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    for name in tokens & SCHEMAS.keys():
        tables[name].createOrReplaceTempView(name)
    for name in tokens & VIEWS.keys():
        VIEWS[name](tables).createOrReplaceTempView(name)
    return tables.spark.sql(query, args=parameters)
