"""Test the production jobs and the pipeline on sample, edge-case and empty corpora."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from statistics import fmean
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from carrel.llm import queries
from carrel.llm.__main__ import QUERIES, main
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_tuples, values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
DOCUMENT_JOBS = {name: job for name, job in QUERIES.items() if name != "revisits"} | {
    "pipeline": corpus_pipeline.run
}

EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (1, "", "en", "a", 0),
    (2, generate_prose(1, 200) + "\nHome | News | Shop", "en", "a", None),
    *[(3, generate_prose(1, 200).upper(), "en", None, 5)] * 2,
    (4, generate_prose(1, 200) + " The end.", None, "b", 5),
    (5, generate_prose(2, 50_000), "xx", "b", 5),
    (None, generate_prose(3), "de", "b", 5),
]


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(sample):
    return dict(
        collect_tuples(pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text")
    )


@pytest.fixture(scope="module")
def result(spark, sample, tmp_path_factory):
    """Return a lookup of results by job and corpus. Jobs run concurrently because small queries leave cores idle."""
    corpus_dirs = {"sample": sample}
    for name, docs, labels in (
        ("awkward", EDGE_CASE_ROWS, [(1, 0, 1), (2, 1, 0), (None, 1, None)]),
        ("empty", [], []),
    ):
        corpus_dirs[name] = str(tmp_path_factory.mktemp(name))
        create_df(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
            f"{corpus_dirs[name]}/documents.parquet"
        )
        create_df(spark, LABELS_SCHEMA, labels).write.parquet(
            f"{corpus_dirs[name]}/labels.parquet"
        )
    with ThreadPoolExecutor(5) as pool:
        futures = {
            (name, corpus): pool.submit(
                lambda job, corpus_dir: job(spark, corpus_dir).toArrow(),
                job,
                corpus_dir,
            )
            for corpus, corpus_dir in corpus_dirs.items()
            for name, job in DOCUMENT_JOBS.items()
        }
    return lambda name, corpus="sample": futures[name, corpus].result()


@pytest.mark.parametrize("name", DOCUMENT_JOBS)
def test_jobs_handle_edge_case_and_empty_corpora(result, name):
    assert result(name, "empty").num_rows == 0
    output_ids = collect_multiset(result(name, "awkward"), "doc_id")
    input_ids = Counter(row[:1] for row in EDGE_CASE_ROWS)
    assert output_ids <= input_ids if name == "pipeline" else output_ids == input_ids


@pytest.mark.parametrize("name", queries.get_sql_statements())
def test_jobs_match_reference_sql(result, sample, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        assert collect_multiset(result(name.replace("_", "-"))) == collect_multiset(
            connection.sql(queries.get_sql_statements()[name]).to_arrow_table()
        )


@pytest.mark.parametrize(
    ("name", "label", "mark", "accuracy"),
    [("toxicity", "toxic", 0.5, 0.93), ("quality-ranking", "quality", 0.3, 0.97)],
)
def test_classifiers_are_accurate_on_held_out_documents(
    result, sample, name, label, mark, accuracy
):
    true_labels = dict(
        collect_tuples(pq.read_table(f"{sample}/labels.parquet"), "doc_id", label)
    )
    rows = collect_tuples(result(name), "doc_id", "held_out", "score", "predicted")
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == (crc32(str(doc_id).encode()) % 5 == 0)
            and predicted == (score >= mark)
            and 0 <= score <= 1
        )
    assert (
        fmean(
            true_labels[row[0]] == row[3]
            for row in rows
            if row[1] and row[0] in true_labels
        )
        >= accuracy
    )


def test_held_out_labels_do_not_leak_into_training(spark, result, sample, tmp_path):
    flipped_label_exprs = (
        f"if({queries.IS_HOLDOUT}, 1 - {label}, {label}) AS {label}"
        for label in ("quality", "toxic")
    )
    labels_df = queries.read_corpus(spark, sample, "labels").selectExpr(
        "doc_id", *flipped_label_exprs
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    for name in ("toxicity", "quality-ranking"):
        assert collect_multiset(
            QUERIES[name](spark, str(tmp_path))
        ) == collect_multiset(result(name))


def test_shard_sizes_are_balanced(result, texts):
    shard_sizes = Counter()
    for doc_id, size, checksum, shard in collect_tuples(
        result("sharding"), "doc_id", "size", "text_crc32", "shard"
    ):
        assert (size, checksum) == (
            len(texts[doc_id].encode()) + 16,
            crc32(texts[doc_id].encode()),
        )
        shard_sizes[shard] += size
    max_doc_size = max(values(result("sharding"), "size"))
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40) <= max_doc_size
        for shard in range(40)
    )


def test_base_secret_findings_match_reference_regexes(result, texts):
    patterns = {
        "assign": (
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    for doc_id, base_sha256 in collect_tuples(
        result("secret-scan"), "doc_id", "base_sha256"
    ):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
                patterns.items()
            )
            for match in re.finditer(pattern, texts[doc_id], re.ASCII)
            if len(match[group]) >= min_length
        )
        assert base_sha256 == digest(",".join(span for *_, span in spans))


def test_mixture_matches_target_language_weights(result):
    total_tokens = sum(values(result("domain-mixing"), "n_tokens"))
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        rows = collect_tuples(
            result("domain-mixing"), "n_tokens", "rate", f"posterior_{language}"
        )
        assert sum(
            n_tokens * rate * posterior for n_tokens, rate, posterior in rows
        ) == pytest.approx(weight * total_tokens, rel=1e-3)


def test_token_digests_match_sentencepiece(result, texts):
    processor = SentencePieceProcessor(model_proto=queries.load_tokenizer_model())
    for doc_id, *actual in collect_tuples(result("piece-encoding")):
        ids = processor.encode(texts[doc_id], add_eos=True)
        digests = digest(" ".join(map(str, ids))), digest(processor.decode(ids))
        assert actual == [len(ids), *digests, len(texts[doc_id].encode())]


def test_stages_filter_rows_and_preserve_extra_columns(spark, sample):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS),
        "n_tokens",
        "clean_text",
        "copies",
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = spark.createDataFrame(stage(spark, docs, sample).toArrow())
        assert output_df.dtypes == docs.dtypes
        assert_columns_preserved(output_df)
        docs = output_df
        ids_by_stage.append(
            sorted(doc_id or 0 for (doc_id,) in collect_tuples(docs, "doc_id"))
        )
    assert ids_by_stage[:3] == [[0, 2, 3, 3, 4, 5], [0, 2, 4, 5], [0, 2, 5]]
    assert all(
        len(text) == length and "|" not in text
        for text, length in collect_tuples(docs, "text", "n_chars")
    )


def test_each_stage_handles_unfiltered_edge_case_rows(spark, sample):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS), "ids", "posterior"
    )
    with ThreadPoolExecutor() as pool:
        stages = (stage for _, stage in corpus_pipeline.STAGES)
        cleaned, exact_deduped, near_deduped, mixed, encoded = pool.map(
            lambda stage: collect_multiset(stage(spark, docs, sample), "doc_id"), stages
        )
    assert (cleaned.total(), exact_deduped.total(), near_deduped.total()) == (6, 6, 5)
    assert mixed <= encoded == Counter(row[:1] for row in EDGE_CASE_ROWS)


def test_pipeline_outputs_lossless_tokens_for_valid_documents(result):
    valid_ids = {
        doc_id
        for doc_id, passed in collect_tuples(result("line-rules"), "doc_id", "kept")
        if passed
    }
    encoded_ids = values(result("pipeline"), "doc_id")
    assert len(valid_ids) / 2 < len(encoded_ids) == len(set(encoded_ids) & valid_ids)
    assert all(values(result("pipeline"), "lossless"))


def test_cli_writes_job_output(spark, result, sample, tmp_path):
    main(["exact-dedup", "--input", sample, "--output", f"{tmp_path}/marked"])
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/marked")
    ) == collect_multiset(result("exact-dedup"))
