"""Sampling of labelled training examples for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions import Sql
from carrel.llm.columns import TEXT_OR_EMPTY
from carrel.operators.shaping import aggregate, top_n
from carrel.sources.folders import materialize

# Hold out one document in five from training for model evaluation.
IS_HOLDOUT: Sql = "crc32(binary(string(doc_id))) % 5 <=> 0"

MAX_EXAMPLES = 30_000


def hash_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by a hash of their keys.

    Rows are pre-filtered so that the top-N step sees about twice ``limit`` rows regardless of input size.
    """
    hash_bucket = f"pmod(xxhash64({', '.join(keys)}), {max(df.count(), 1)}L)"
    return top_n(
        df.where(f"{hash_bucket} < {2 * limit}"), limit, F.expr(hash_bucket), *keys
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label: Sql, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return a materialised table of ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` documents.

    That limit makes the sampled labels small enough to broadcast, so the corpus is scanned once and not shuffled.
    Null ids, null labels and ids with conflicting labels are dropped. Examples are deduplicated by id, keeping
    the text that sorts first, and then by text and label.
    """
    non_null_labels = labels.selectExpr("doc_id", f"{label} AS label").dropna()
    consistent_labels = aggregate(
        non_null_labels, "doc_id", label="min(label)", highest="max(label)"
    ).where("label = highest")
    sampled_labels = hash_sample(
        consistent_labels.drop("highest"), max_examples, "doc_id"
    )
    labelled_docs = docs.selectExpr("doc_id", f"{TEXT_OR_EMPTY} AS text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduped_by_id = aggregate(labelled_docs, "doc_id", "label", text="min(text)")
    return materialize(aggregate(deduped_by_id, "text", "label", doc_id="min(doc_id)"))
