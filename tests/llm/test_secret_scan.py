"""Tests for the secret scanner against a Python regex reference implementation. All credentials are fake."""

import random
import re
from collections import Counter

from carrel.llm.secret_scan import DETECTORS, SCOPE_DELIMITER, find_secrets
from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import collect_tuples

ACCESS = "AKIA" + "MADEUP0123456789"
OPAQUE = "MadeUp0" * 6


def compute_expected_findings(text, reach=200):
    scope_boundaries = [match.start() for match in re.finditer(SCOPE_DELIMITER, text)]
    candidates = sorted(
        (
            match.start(),
            detector_index,
            match.end(),
            sum(offset <= match.start() for offset in scope_boundaries),
            detector,
        )
        for detector_index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.value_group]) >= detector.min_length
    )
    for start, _, end, scope, detector in candidates:
        counterparts = [
            (max(start - other_end, other_start - end, 0), other_start)
            for other_start, _, other_end, other_scope, other_detector in candidates
            if other_scope == scope
            and (other_detector.role == "secret") != (detector.role == "secret")
        ]
        _, linked_to = min(
            (counterpart for counterpart in counterparts if counterpart[0] <= reach),
            default=(None, None),
        )
        if linked_to is not None or not detector.weak:
            yield detector.kind, detector.role, start, end, linked_to


def collect_findings(docs_df, **kwargs):
    rows = collect_tuples(find_secrets(docs_df, **kwargs))
    return [
        (doc_id, tuple(tuple(finding.values()) for finding in findings))
        for doc_id, findings in rows
    ]


def test_findings_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = [
        "Token",
        "api_key",
        "user",
        "pwd",
        "=",
        " : ",
        '"',
        "abcdef012345",
        "x1",
        ACCESS,
        "AKIA",
        OPAQUE,
        "😀",
    ]
    fragments += [
        " ",
        " ",
        "\n",
        "\n\n",
        "\n[prod]",
        "10.0.0.1",
        "db://me:pw@example.org",
        "z" * 30,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "é " * 500_000 + "secret=madeup"]
    rows = [*enumerate(texts), (None, ACCESS), (0, texts[0]), (0, ACCESS)]
    expected = Counter(
        (doc_id, tuple(compute_expected_findings(text or "", reach=25)))
        for doc_id, text in rows
    )
    assert (
        Counter(collect_findings(create_documents_df(spark, rows), reach=25))
        == expected
    )


def test_reports_weak_matches_only_with_nearby_counterpart(spark):
    expected_kinds = {
        OPAQUE: [],
        "user=alice host=db.example.org": [],
        f"{ACCESS} {OPAQUE}": ["access", "opaque"],
        f"{ACCESS}\n\n{OPAQUE}": ["access"],
        f"{ACCESS}\n[other]\n{OPAQUE}": ["access"],
        ACCESS + " " * 200 + OPAQUE: ["access", "opaque"],
        ACCESS + " " * 201 + OPAQUE: ["access"],
        "Server=db.example.org;Uid=alice;Pwd=made-up": [
            "endpoint",
            "account",
            "passphrase",
        ],
        "token=token: abcdefg": [],
    }
    findings_by_doc = dict(
        collect_findings(create_documents_df(spark, list(enumerate(expected_kinds))))
    )
    assert {
        text: [finding[0] for finding in findings_by_doc[doc_id]]
        for doc_id, text in enumerate(expected_kinds)
    } == expected_kinds


def test_links_findings_per_line_in_large_credential_dump(spark):
    line = "user=alice pwd=made-up" + " " * 20 + "\n"
    [(_, findings)] = collect_findings(create_documents_df(spark, [(1, line * 5000)]))
    linked_offsets = [
        linked_to for kind, *_, linked_to in findings if kind == "passphrase"
    ]
    assert linked_offsets == [line_index * len(line) for line_index in range(5000)]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert collect_findings(create_documents_df(spark, [])) == []
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, ACCESS)]), "found", "findings"
    )
    assert collect_findings(docs_df) == [(1, (("access", "identifier", 0, 20, None),))]
