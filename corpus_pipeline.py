"""Prepare training tokens from raw documents: clean, deduplicate, rebalance languages and tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the last
preserves its input columns.

Empty inputs produce empty outputs. The first stage filters out null and empty texts; later stages treat null text
as an empty string. Deduplication keeps one of any duplicate or tied rows. Null IDs, languages and sources pass
through like any other value. Extra columns, regardless of name, pass through until the last stage drops them.
"""

import argparse
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from carrel.llm.columns import fold_ascii, restore_columns, stash_columns
from carrel.llm.exact_dedup import drop_exact_duplicates
from carrel.llm.line_rules import apply_line_rules
from carrel.llm.mixing import fit_sampling_rates, with_sampling_rates
from carrel.llm.near_dedup import drop_near_duplicates
from carrel.llm.pieces import encode
from carrel.llm.queries import (
    LANGUAGE_WEIGHTS,
    read_corpus,
    load_tokenizer_model,
    with_language_posteriors,
)
from carrel.session import build_session, apply_default_config
from carrel.sources.folders import HadoopPath, OwnedFolder, materialize, scratch_space
from carrel.sources.tables import get_table_path

# Minimum mixture size as a fraction of input tokens. A language too scarce to meet its target at this size
# stays underrepresented rather than shrinking the mixture further.
MIN_TOKEN_FRACTION = 0.5


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules."""
    apply_default_config(spark)
    valid_df = apply_line_rules(stash_columns(docs, text="text")).where("kept")
    return restore_columns(
        valid_df, docs, text="clean_text", n_chars="bigint(length(clean_text))"
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest ID."""
    apply_default_config(spark)
    return drop_exact_duplicates(docs, normalise=fold_ascii)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of near duplicates (Jaccard similarity >= 0.8 on five-word shingles)."""
    apply_default_config(spark)
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the target token share per language, without replacement and dropping few documents."""
    apply_default_config(spark)
    scored_df = materialize(
        with_language_posteriors(
            stash_columns(docs, doc_id="doc_id", text="text", lang="lang")
        ).drop("text")
    )
    mixture = fit_sampling_rates(
        scored_df,
        LANGUAGE_WEIGHTS,
        token_share=MIN_TOKEN_FRACTION,
        grow=True,
        max_rate=1,
    )
    return restore_columns(
        with_sampling_rates(scored_df, mixture).where("copies > 0"), docs
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, their byte spans and whether they decode losslessly to the original text."""
    apply_default_config(spark)
    encoded_df = encode(
        docs.select("doc_id", "lang", "source", "text"),
        load_tokenizer_model(),
        add_end=True,
        round_trip=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "starts",
        "ends",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_languages),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def run_with_checkpoints(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage as a table in ``output`` and resume after the last completed stage.

    A table is published only once fully written, and a stage's temporary tables are deleted as soon as it ends.
    """
    docs = read_corpus(spark, folder)
    _ensure_input_fingerprint(spark, folder, output)
    for stage_number, (stage_name, stage) in enumerate(STAGES, 1):
        table_name = f"{stage_number}_{stage_name}"
        if table_name not in HadoopPath(spark, output).names():
            staging_dir = OwnedFolder(spark, output, "_incoming")
            try:
                with scratch_space():
                    stage(spark, docs, folder).write.parquet(staging_dir.path)
                staging_dir.publish(HadoopPath(spark, f"{output}/{table_name}"))
            finally:
                staging_dir.remove()
        docs = spark.read.parquet(f"{output}/{table_name}")
    return docs


def _ensure_input_fingerprint(spark: SparkSession, folder: str, output: str) -> None:
    """Record a fingerprint of the input's path, size and modification time, or raise if ``output`` has a different one."""
    source_path = get_table_path(folder.rstrip("/"), "documents")
    marker = (
        "_source-"
        + sha256(
            repr((source_path, HadoopPath(spark, source_path).version())).encode()
        ).hexdigest()
    )
    existing_markers = [
        name
        for name in HadoopPath(spark, output).names()
        if name.startswith("_source-")
    ]
    if not existing_markers:
        HadoopPath(spark, f"{output}/{marker}").create_empty()
    elif existing_markers != [marker]:
        raise ValueError(
            f"{output} holds the stages of other documents; choose a new folder"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the pipeline with checkpointing."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages; give it again to resume",
    )
    args = parser.parse_args(argv)
    run_with_checkpoints(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
