"""Search catalogue records by MARC tag and subfield."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carrel.functions import Sql
from carrel.functions.filters import all_of, is_in, any_of, equal_to
from carrel.functions.patterns import matches_pattern
from carrel.functions.text import text_equals
from carrel.operators.shaping import aggregate


@dataclass(frozen=True)
class MarcPredicate:
    """A predicate on tag number, subfield code and data pattern, each of which is optional.

    A tag number alone matches any tag with that number, even an empty one. Otherwise a single subfield
    must match both the code and the pattern, so ``MarcPredicate()`` matches any subfield.
    """

    tag: int | None = None
    subfield: str | None = None
    pattern: str | None = None

    def condition(self) -> Sql:
        """Return the predicate as a SQL condition on the output of ``flatten_marc_fields``."""
        matches_tag = equal_to("tag_number", self.tag)
        if self.tag is not None and self.subfield is None and self.pattern is None:
            return matches_tag
        return all_of(
            matches_tag,
            "is_subfield",
            text_equals("subfield", self.subfield),
            matches_pattern("data", self.pattern),
        )


def flatten_marc_fields(tags_df: DataFrame) -> DataFrame:
    """Explode tags to one row per subfield. A tag without subfields yields one row where ``is_subfield`` is false."""
    exploded_df = tags_df.selectExpr(
        "bib_id",
        "tag_id",
        "tag_number",
        "posexplode_outer(subfields) AS (position, entry)",
    )
    return exploded_df.selectExpr(
        "bib_id",
        "tag_id",
        "tag_number",
        "entry.subfield",
        "entry.data",
        "position IS NOT NULL AS is_subfield",
    )


def filter_marc_fields(tags_df: DataFrame, predicate: MarcPredicate) -> DataFrame:
    """Return the rows of ``flatten_marc_fields`` that match the predicate."""
    return flatten_marc_fields(tags_df).where(predicate.condition())


def with_marc_flags(
    bibs_df: DataFrame, tags_df: DataFrame, predicates: Mapping[str, MarcPredicate]
) -> DataFrame:
    """Add one boolean column per named predicate, true if any field of the bib matches it."""
    filtered_tags_df = tags_df.where(
        any_of(
            *(
                equal_to("tag_number", predicate.tag)
                for predicate in predicates.values()
            )
        )
    )
    return with_field_flags(
        bibs_df,
        flatten_marc_fields(filtered_tags_df),
        {name: predicate.condition() for name, predicate in predicates.items()},
    )


def with_field_flags(
    bibs_df: DataFrame, fields_df: DataFrame, conditions: Mapping[str, Sql]
) -> DataFrame:
    """Add one boolean column per named condition, true if any of the bib's rows in ``fields_df`` matches it.

    All flags are computed in one pass over the fields and aggregated to one row per bib before the join.
    """
    matched_df = fields_df.where(any_of(*conditions.values()))
    flags_df = aggregate(
        matched_df,
        "bib_id",
        **{name: f"bool_or({condition})" for name, condition in conditions.items()},
    )
    return bibs_df.join(flags_df, "bib_id", "left").fillna(
        False, subset=list(conditions)
    )


def filter_missing_tags(
    bibs_df: DataFrame, tags_df: DataFrame, tag_numbers: Collection[int]
) -> DataFrame:
    """Return the bibs that have none of the given tags."""
    tagged_ids_df = (
        tags_df.where(is_in("tag_number", tag_numbers)).select("bib_id").distinct()
    )
    return bibs_df.join(tagged_ids_df, "bib_id", "left_anti")
