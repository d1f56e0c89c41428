"""Queries that run the corpus operators with production settings over the full tables of a snapshot folder.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``labels.parquet`` (doc_id,
quality, toxic). Where a query's result can be expressed in plain SQL, ``sql/`` has a DuckDB statement of the same name.
"""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carrel.functions import Sql
from carrel.llm.columns import TEXT_OR_EMPTY, fold_ascii
from carrel.llm.domains import fit_domain_model, with_posteriors
from carrel.llm.exact_dedup import mark_exact_copies
from carrel.llm.examples import IS_HOLDOUT, sample_labelled_examples
from carrel.llm.lexicon import fit_lexicon
from carrel.llm.line_rules import apply_line_rules
from carrel.llm.mixing import fit_sampling_rates, with_sampling_rates
from carrel.llm.near_dedup import SimilarityConfig, mark_near_copies
from carrel.llm.pieces import encode
from carrel.llm.quality_ranking import (
    estimate_low_quality_fraction,
    fit_ranker,
    preferences_from_labels,
    threshold_by_quantile,
    with_quality_score,
)
from carrel.llm.secret_scan import find_secrets
from carrel.llm.sharding import assign_shards
from carrel.llm.toxicity import score_toxicity
from carrel.session import apply_default_config
from carrel.sources.folders import materialize
from carrel.sources.tables import get_table_path

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.17, "fr": 0.19, "es": 0.12}

TOKENIZER_FILE = "piece_bpe_32k.model"

SHARDS, BYTES_PER_RECORD = 40, 16


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from the snapshot folder."""
    return apply_default_config(spark).read.parquet(get_table_path(folder, table))


def load_tokenizer_model(folder: str | None = None) -> bytes:
    """Load the production tokenizer model from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()


def with_language_posteriors(docs: DataFrame) -> DataFrame:
    """Add token counts and a posterior over the mixture's languages, using a model trained on documents with a ``lang``."""
    examples = sample_labelled_examples(docs, docs, "lang", max_examples=10_000)
    return with_posteriors(docs, fit_domain_model(examples, LANGUAGE_WEIGHTS))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the non-holdout labels."""
    docs = read_corpus(spark, folder)
    scored_df = score_toxicity(
        docs.select("doc_id", "text"),
        fit_lexicon(_load_training_examples(docs, folder, "toxic")),
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(hits) AS n_hits",
    )


def domain_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's sampling rate and copy count (at most four) for a mixture the size of the corpus."""
    posteriors_df = materialize(
        with_language_posteriors(read_corpus(spark, folder)).select(
            "doc_id", "source", "n_tokens", "posterior"
        )
    )
    rates_df = with_sampling_rates(
        posteriors_df, fit_sampling_rates(posteriors_df, LANGUAGE_WEIGHTS, max_rate=4)
    )
    posterior_exprs = (
        f"coalesce(posterior['{language}'], 0D) AS posterior_{language}"
        for language in LANGUAGE_WEIGHTS
    )
    return rates_df.selectExpr(
        "doc_id", "source", "n_tokens", *posterior_exprs, "rate", "copies"
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 80 percent similarity of four-word shingles."""
    marked_df = mark_near_copies(
        read_corpus(spark, folder), SimilarityConfig(shingle_words=4)
    )
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def quality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a ranker fitted on the non-holdout labels."""
    docs = read_corpus(spark, folder)
    examples = _load_training_examples(docs, folder, "quality")
    ranker = fit_ranker(examples, preferences_from_labels(examples))
    ranked_df = materialize(
        with_quality_score(docs, ranker).select("doc_id", "strength")
    )
    scored_df = threshold_by_quantile(
        ranked_df,
        estimate_low_quality_fraction(ranked_df, with_quality_score(examples, ranker)),
        pass_mark=0.3,
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "score",
        "int(kept) AS predicted",
        "strength",
    )


def line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, failed line counts and ``kept`` flag under the default rules."""
    return apply_line_rules(read_corpus(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to byte-balanced shards by language, source and length. Identical texts are co-located."""
    metadata_df = read_corpus(spark, folder).selectExpr(
        "doc_id",
        "lang",
        "source",
        f"bigint(octet_length({TEXT_OR_EMPTY})) + {BYTES_PER_RECORD} AS size",
        f"crc32({TEXT_OR_EMPTY}) AS text_crc32",
        f"xxhash64({TEXT_OR_EMPTY}) AS text_hash",
    )
    dimensions = ["lang", "source", "ln(size)"]
    return assign_shards(
        metadata_df,
        size="size",
        dimensions=dimensions,
        shards=SHARDS,
        group="text_hash",
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's credentials: counts and a digest of the strong matches, and the spans of all findings."""

    def format_spans(findings: Sql) -> Sql:
        return f"concat_ws(',', transform({findings}, each -> concat_ws(':', each.kind, each.start, each.end)))"

    strong_kinds = ("assign", "access", "hex")
    return find_secrets(read_corpus(spark, folder)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, each -> each.kind = '{kind}'))) AS n_{kind}"
            for kind in strong_kinds
        ),
        f"sha2({format_spans(f'filter(findings, each -> each.kind IN {strong_kinds})')}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
        "bigint(size(filter(findings, each -> each.linked_to IS NOT NULL))) AS n_linked",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Mark exact duplicates, ignoring ASCII case. The largest (newest) id in each group is kept."""
    docs = read_corpus(spark, folder).selectExpr(
        "doc_id", f"{fold_ascii(TEXT_OR_EMPTY)} AS text"
    )
    marked_df = mark_exact_copies(
        docs.selectExpr("*", "sha2(text, 256) AS text_sha256"), keep="largest"
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and the number of bytes spanned."""
    return encode(
        read_corpus(spark, folder),
        load_tokenizer_model(),
        add_end=True,
        round_trip=True,
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(element_at(ends, -1) - starts[0]) AS spanned_bytes",
    )


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statements, keyed by query name."""
    sql_files = (files(__package__) / "sql").iterdir()
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }


def _load_training_examples(docs: DataFrame, folder: str, label_col: str) -> DataFrame:
    return sample_labelled_examples(
        docs,
        read_corpus(docs.sparkSession, folder, "labels").where(f"NOT ({IS_HOLDOUT})"),
        label_col,
    )
