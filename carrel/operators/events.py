"""Filter transaction log events and pivot their attribute rows into columns.

An event consists of one header row and any number of detail rows. A detail row's subtype identifies the
attribute its numeric value represents, such as the patron, item or shelf. Attributes may be missing, null
or repeated, and a bulk change logs one row per affected record.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions import Sql, identifier, literal
from carrel.functions.filters import all_of, is_in, any_of, in_period, equal_to
from carrel.operators.joins import skew_join, near
from carrel.operators.shaping import aggregate, alias_expressions, union_by_name
from carrel.operators.tallies import (
    TALLY_CAPACITY,
    Tally,
    max_tally_count,
    explode_tallies,
)
from carrel.periods import Period
from carrel.sources.schemas import EVENT_MONTH_COLUMN, EVENT_HEADER_COLUMNS
from carrel.sources.tables import Tables

# Overflowing events are broadcast by hash bucket, which bounds the broadcast size regardless of their number.
_BUCKET = f"hash(transaction_id) & {2**20 - 1} AS _bucket"


def filter_by_period(log_df: DataFrame, period: Period | None) -> DataFrame:
    """Filter log rows to the period by client time, pruning partitions if the log is partitioned by month."""
    if period is not None and EVENT_MONTH_COLUMN in log_df.columns:
        first_month, last_month = period.months
        log_df = log_df.where(
            f"{EVENT_MONTH_COLUMN} BETWEEN {literal(first_month)} AND {literal(last_month)}"
        )
    return log_df.where(in_period("tran_client_date", period))


def headers_to_events(headers_df: DataFrame) -> DataFrame:
    """Project header rows to the column names used by reports, including ``branch_id`` and ``event_time``."""
    return headers_df.selectExpr(
        "transaction_id",
        "transaction_type_id",
        "organization_id AS branch_id",
        "user_id",
        "workstation_id",
        "tran_client_date AS event_time",
        "transaction_date",
    )


def get_event_headers(
    tables: Tables, types: Collection[int] | None, period: Period | None = None
) -> DataFrame:
    """Return one row per event of the given types in the period."""
    return headers_to_events(_filter_log(tables["transaction_headers"], types, period))


def select_events(
    tables: Tables,
    types: Collection[int] | None,
    period: Period | None = None,
    branches: Collection[int] | None = None,
) -> Events:
    """Return the events matching the given types, period and branches, with their details.

    Details from the stored log use the same filters as the headers. Snapshot details have no type, time or
    branch columns, so they are filtered by transaction id instead, which triggers a small Spark job.
    """
    headers_df = get_event_headers(tables, types, period).where(
        is_in("branch_id", branches)
    )
    details_df = tables["transaction_details"]
    if types is None and period is None and branches is None:
        return Events(headers_df, details_df)
    if set(EVENT_HEADER_COLUMNS) <= set(details_df.columns):
        return Events(
            headers_df,
            _filter_log(details_df, types, period).where(
                is_in("organization_id", branches)
            ),
        )
    id_filter = near(headers_df, "transaction_id")
    # Spark cannot skip row groups on a timestamp without a time zone, so the id ranges also help the header scan.
    return Events(headers_df.where(id_filter.in_spans), id_filter(details_df))


def resolve_string(
    tables: Tables, df: DataFrame, string_id_col: str, output_col: str
) -> DataFrame:
    """Look up the logged string for each string id and add it as ``output_col``, dropping unmatched rows."""
    strings_df = tables["transaction_strings"]
    lookup_df = strings_df.selectExpr(
        f"transaction_string_id AS {string_id_col}",
        f"transaction_string AS {output_col}",
    )
    return skew_join(df, lookup_df, string_id_col)


@dataclass(frozen=True)
class Events:
    """A set of log events: one header row per event, and a superset of their detail rows.

    Attributes are specified as a mapping from output column name to subtype.
    """

    headers: DataFrame
    details: DataFrame

    def where(self, condition: Sql) -> Events:
        """Filter the events by a condition on their headers."""
        return Events(self.headers.where(condition), self.details)

    def keeping(self, *columns: str) -> Events:
        """Project the headers to ``transaction_id`` and the given columns."""
        return Events(self.headers.selectExpr("transaction_id", *columns), self.details)

    def with_values(self, subtype: int, values: Collection[int] | None) -> Events:
        """Filter one attribute's detail rows to the given values, leaving headers and other attributes unchanged."""
        is_other_subtype = f"NOT {_has_subtype(subtype)}"
        return Events(
            self.headers,
            self.details.where(any_of(is_other_subtype, is_in("num_value", values))),
        )

    def with_all_values_as(self, subtype: int) -> Events:
        """Append a copy of every detail row under the given subtype."""
        copies_df = self.details.selectExpr(
            "transaction_id",
            f"{literal(subtype)} AS transaction_subtype_id",
            "num_value",
        )
        return Events(self.headers, union_by_name([self.details, copies_df]))

    def with_attribute(
        self, column: str, subtype: int, *, distinct: bool = False
    ) -> DataFrame:
        """Return one row per event and detail row of an attribute, deduplicating values if ``distinct`` is set."""
        return skew_join(
            self._rows_of(column, subtype, distinct), self.headers, "transaction_id"
        )

    def with_lowest(self, attributes: Mapping[str, int]) -> DataFrame:
        """Return one row per event with the minimum non-null value of each attribute.

        Details are partially aggregated before the shuffle, so bulk changes do not cause skew.
        """
        min_exprs = {
            name: f"min(if({_has_subtype(subtype)}, num_value, NULL))"
            for name, subtype in attributes.items()
        }
        min_values_df = aggregate(
            self._details_of(attributes.values()), "transaction_id", **min_exprs
        )
        return self.headers.join(min_values_df, "transaction_id", "left")

    def with_each(
        self, column: str, subtype: int, min_attributes: Mapping[str, int]
    ) -> DataFrame:
        """Return one row per event and distinct non-null attribute value, with the minimum of each of ``min_attributes``.

        Intended for reports on holds or copies, where one event may reference any number of records.
        """
        record_ids_df = self._rows_of(column, subtype, distinct=True).dropna()
        return skew_join(
            record_ids_df,
            self.with_lowest(min_attributes) if min_attributes else self.headers,
            "transaction_id",
        )

    def widen(
        self,
        required: Mapping[str, int],
        optional: Mapping[str, int] | None = None,
        *,
        distinct: bool = False,
    ) -> DataFrame:
        """Pivot the details into one column per attribute and add those columns to the headers.

        Each event yields one row per combination of its detail rows, equivalent to one join per attribute.
        A missing required attribute drops the event, a missing optional one is null, and a detail row with
        a null value counts as present. Duplicate detail rows produce duplicate output unless ``distinct`` is set.

        The details are scanned once, regardless of the number of attributes, and are reduced to fixed-size
        tallies before the shuffle. The rare events that overflow a tally use a fallback branch of the plan, which
        adaptive query execution prunes if there are none. This call is lazy and persists nothing.
        """
        optional = optional or {}
        columns = [*self.headers.columns, *required, *optional]
        if len({column.lower() for column in columns}) < len(columns):
            raise ValueError(
                f"attribute columns need names of their own, got {', '.join(columns)}"
            )
        if not required and not optional:
            return self.headers

        attributes = {**required, **optional}
        tallies = {
            subtype: Tally(f"_tally_{index}", _has_subtype(subtype), "num_value")
            for index, subtype in enumerate(attributes.values())
        }
        details_df = self._details_of(tallies).where("transaction_id IS NOT NULL")
        agg_exprs = {
            name: expr
            for tally in tallies.values()
            for name, expr in tally.aggregates().items()
        }
        tallies_df = aggregate(
            details_df,
            "transaction_id",
            _most_rows=max_tally_count(tallies.values()),
            **agg_exprs,
        )
        has_required = all_of(
            *(f"{tallies[subtype].rows} > 0" for subtype in required.values())
        )
        has_overflow = f"_most_rows > {TALLY_CAPACITY}"

        within_capacity_df = self.headers.join(
            tallies_df, "transaction_id", "left"
        ).where(f"{has_required} AND {has_overflow} IS NOT TRUE")
        exploded_df = explode_tallies(
            within_capacity_df,
            {name: tallies[subtype] for name, subtype in attributes.items()},
            distinct=distinct,
        )
        when_clauses = " ".join(
            f"WHEN {tally.rows} THEN {literal(subtype)}"
            for subtype, tally in tallies.items()
        )
        largest_subtype = f"max(struct(_most_rows, CASE _most_rows {when_clauses} END AS subtype)).subtype"
        overflow_buckets_df = aggregate(
            tallies_df.where(has_overflow), _BUCKET, _bulky=largest_subtype
        )
        bucketed_details_df = details_df.selectExpr(
            "transaction_id", "transaction_subtype_id", "num_value", _BUCKET
        )
        overflow_candidates = Events(
            self.headers,
            bucketed_details_df.join(F.broadcast(overflow_buckets_df), "_bucket"),
        )
        overflow_df = overflow_candidates._widen_by_streaming(
            attributes, tallies, has_required, distinct
        )
        return exploded_df.selectExpr(*map(identifier, columns)).union(
            overflow_df.selectExpr(*map(identifier, columns))
        )

    def _widen_by_streaming(
        self,
        attributes: Mapping[str, int],
        tallies: Mapping[int, Tally],
        has_required: Sql,
        distinct: bool,
    ) -> DataFrame:
        """Pivot the events that overflow a tally. The details' ``_bulky`` column holds the subtype with the most rows.

        That attribute is kept as rows and joined to arrays of the other attributes. The output size is the
        product of their sizes, so no array is longer than its square root. A sort-merge join is used because
        Spark can split its skewed partitions, whereas a runtime switch to a broadcast join would leave a
        single task reading a very large event.
        """
        collect_fn = "collect_set" if distinct else "collect_list"
        agg_exprs = {
            "_streamed": "max(struct(transaction_subtype_id = _bulky, transaction_subtype_id AS id)).id"
        }
        for subtype, tally in tallies.items():
            has_multiple_columns = list(attributes.values()).count(subtype) > 1
            should_collect = (
                tally.condition
                if has_multiple_columns
                else f"{tally.condition} AND _bulky != {literal(subtype)}"
            )
            agg_exprs[tally.rows] = tally.count_rows()
            agg_exprs[tally.prefix] = (
                f"{collect_fn}(if({should_collect}, struct(num_value), NULL)).num_value"
            )
        has_overflow = any_of(
            *(f"{tally.rows} > {TALLY_CAPACITY}" for tally in tallies.values())
        )
        collected_df = aggregate(
            self.details, "transaction_id", "_bulky", **agg_exprs
        ).where(all_of(has_required, has_overflow))
        values_df = self.details.withColumnsRenamed(
            {"transaction_subtype_id": "_streamed", "num_value": "_value"}
        )
        events_df = self.headers.join(collected_df, "transaction_id").hint("merge")
        array_exprs = {
            name: tallies[subtype].prefix for name, subtype in attributes.items()
        }
        for subtype, name in dict(zip(attributes.values(), attributes)).items():
            array_exprs[name] = (
                f"if({equal_to('_streamed', subtype)}, array(_value), {array_exprs[name]})"
            )
        explode_exprs = {
            name: f"explode_outer({array_expr})"
            for name, array_expr in array_exprs.items()
        }
        # Including _bulky in the join keys makes both sides use the same broadcast, so Spark builds it only once.
        joined_df = skew_join(
            values_df.distinct() if distinct else values_df,
            events_df,
            ["transaction_id", "_bulky", "_streamed"],
        )
        return joined_df.selectExpr(
            *self.headers.columns, *alias_expressions(explode_exprs)
        )

    def _details_of(self, subtypes: Collection[int]) -> DataFrame:
        return self.details.where(
            is_in("transaction_subtype_id", sorted(set(subtypes)))
        )

    def _rows_of(self, column: str, subtype: int, distinct: bool) -> DataFrame:
        values_df = self._details_of([subtype]).selectExpr(
            "transaction_id", f"num_value AS {identifier(column)}"
        )
        return values_df.distinct() if distinct else values_df


def _has_subtype(subtype: int) -> Sql:
    return equal_to("transaction_subtype_id", subtype)


def _filter_log(
    log_df: DataFrame, types: Collection[int] | None, period: Period | None
) -> DataFrame:
    return filter_by_period(log_df, period).where(is_in("transaction_type_id", types))
