"""Predict each item's material type to find miscoded items that fixed rules miss.

The model is a decision list over increasingly specific contexts: all items, items of a format, items of that
format in a collection, and so on. Training counts the types in all contexts at once. A specific context
overrides a broader one only if its most frequent type leads by a statistically significant margin. The model
is built from integer counts, so it is deterministic, and a cataloger can inspect it as a table.
"""

from pyspark.sql import DataFrame

from carrel.codes import PHYSICAL_DESCRIPTION_TAG
from carrel.functions import literal
from carrel.functions.text import normalize_text
from carrel.operators.joins import skew_join
from carrel.operators.marc import MarcPredicate, filter_marc_fields
from carrel.operators.shaping import aggregate
from carrel.registry import report
from carrel.sources.folders import materialize
from carrel.sources.tables import Tables

# Ordered from least to most specific.
FEATURES = (
    "format_id",
    "collection_id",
    "call_number_class",
    "physical_form",
    "leader_type",
)

# The minimum lead over the runner-up required of a specific context, in standard deviations of a sign test.
_MIN_MARGIN = 2

# An alphabetic call number prefix, such as JNF or DVD, identifies the item's class.
_CALL_NUMBER_CLASS = r"^ *(\p{L}+) "


def build_item_features(tables: Tables) -> DataFrame:
    """Return each item that has a material type and a bib, with its features in the ``profile`` struct."""
    descriptions = filter_marc_fields(
        tables["bib_tags"], MarcPredicate(PHYSICAL_DESCRIPTION_TAG)
    )
    physical_forms = aggregate(
        descriptions, "bib_id", physical_form=f"min({normalize_text('data')})"
    )
    bibs = tables["bibs"].selectExpr(
        "bib_id", "format_id", f"{normalize_text('marc_bib_type')} AS leader_type"
    )
    items = (
        tables["item_records"]
        .where("material_type_id IS NOT NULL")
        .selectExpr(
            "item_id",
            "bib_id",
            "material_type_id",
            "collection_id",
            f"lower(regexp_extract(call_number, {literal(_CALL_NUMBER_CLASS)})) AS call_number_class",
        )
    )
    enriched_items = skew_join(
        items, bibs.join(physical_forms, "bib_id", "left"), "bib_id"
    )
    return enriched_items.selectExpr(
        "item_id",
        "bib_id",
        "material_type_id",
        f"struct({', '.join(FEATURES)}) AS profile",
    )


def train(examples: DataFrame) -> DataFrame:
    """Train the decision list, returning one rule (context, suggested_type_id, confidence) per qualifying context."""
    profile_counts = aggregate(
        examples, "profile", "material_type_id", copies="count(*)"
    )
    context_counts = aggregate(
        _explode_contexts(profile_counts),
        "context",
        "material_type_id",
        copies="sum(copies)",
    )
    rank_window = "OVER (PARTITION BY context ORDER BY copies DESC, material_type_id)"
    ranked = context_counts.selectExpr(
        "*",
        f"row_number() {rank_window} AS place",
        f"lead(copies, 1, 0) {rank_window} AS runner_up",
        "sum(copies) OVER (PARTITION BY context) AS total",
    )
    is_significant = f"copies - runner_up >= {_MIN_MARGIN} * sqrt(copies + runner_up)"
    return ranked.where(
        f"place = 1 AND (context.depth <= 1 OR {is_significant})"
    ).selectExpr(
        "context",
        "material_type_id AS suggested_type_id",
        "(copies + 1) / (total + 2) AS confidence",
    )


def predict_material_types(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the prediction from each item's most specific matching rule, or null if ``rules`` is empty."""
    predictions = aggregate(
        skew_join(
            _explode_contexts(items.select("profile").distinct()), rules, "context"
        ),
        "profile",
        suggested_type_id="max_by(suggested_type_id, context.depth)",
        confidence="max_by(confidence, context.depth)",
    )
    return skew_join(items, predictions, "profile", "left")


@report
def material_type_suggestions(tables: Tables, *, hold_out_every: int = 5) -> DataFrame:
    """Return each item's current material type, its suggested type and the model's confidence.

    Items of every ``hold_out_every``-th bib are scored but excluded from training, so their rows show
    how well the model performs on unseen titles.
    """
    items = materialize(
        build_item_features(tables).selectExpr(
            "*", f"bib_id % {literal(hold_out_every)} = 0 AS held_out"
        )
    )
    scored = predict_material_types(items, train(items.where("NOT held_out")))
    return scored.selectExpr(
        "item_id", "held_out", "material_type_id", "suggested_type_id", "confidence"
    )


def _explode_contexts(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``context``: a prefix of its profile, with the remaining features null."""
    masked_features = (
        f"if(depth > {index}, profile.{name}, NULL) AS {name}"
        for index, name in enumerate(FEATURES)
    )
    exploded = df.selectExpr("*", f"explode(sequence(0, {len(FEATURES)})) AS depth")
    return exploded.selectExpr(
        "*", f"struct(depth, {', '.join(masked_features)}) AS context"
    )
