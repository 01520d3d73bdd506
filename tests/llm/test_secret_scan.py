"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oilwake.llm import queries, secret_network
from oilwake.llm.secret_examples import (
    generate_synthetic_findings,
    generate_synthetic_snippets,
)
from oilwake.llm.secret_network import fit_secret_model, gradients, init_weights, logits
from oilwake.llm.secret_rules import find_rule_spans
from oilwake.llm.secret_scan import (
    bootstrap_findings,
    sample_labelled_findings,
    scan_secrets,
    detect_secrets,
)
from tests.llm.builders import (
    collect_by_id,
    collect_column_by_id,
    make_documents,
    sample,
)
from tests.llm.gradient_check import assert_gradients_match_numerical

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    " : ",
    '"',
    "AKIA",
    "ABCD1234",
    "abcdef012345",
    "é😀",
]


def reference_spans(text: str, whole: bool = False) -> list[tuple]:
    spans = (
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_secret_model(
        bootstrap_findings(queries.read_table(spark, data_dir, "documents"))
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, max_examples=500)
def test_rules_match_reference_regexes(text):
    assert sorted(find_rule_spans(text)) == sorted(reference_spans(text))


def test_query_reports_rule_matches_and_ignores_prose(spark, data_dir):
    actual = collect_by_id(queries.secret_scan(spark, data_dir))
    assert any(row["n_assign"] for row in actual.values())
    for doc_id, text in sample(data_dir).items():
        matches = reference_spans(text, whole=True)
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in matches
        )
        assert actual[doc_id] == {
            "doc_id": doc_id,
            **{f"n_{kind}": expected_spans.count(kind) for kind, *_ in RULES},
            "base_sha256": hashlib.sha256(expected_spans.encode()).hexdigest(),
            "spans": expected_spans,
        }


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = ['é Token = "' + "ab12" * 6, "AKIA" + "A" * 16 + "TOKEN=abcdef", None]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = ["assign:2:35,hex:11:35", "access:0:25,assign:20:32", ""]
    assert collect_column_by_id(
        queries.secret_scan(spark, str(tmp_path)), "base_sha256"
    ) == {
        n: hashlib.sha256(spans.encode()).hexdigest()
        for n, spans in enumerate(expected_spans)
    }


def test_gradients_match_finite_differences():
    findings = list(generate_synthetic_findings([], 12))
    candidates, labels = zip(*findings)
    assert_gradients_match_numerical(
        init_weights(np.random.default_rng(0)),
        lambda weights: logits(weights, candidates),
        lambda weights: gradients(weights, findings),
        labels,
    )


def test_recall_and_calibration_on_unseen_findings(model):
    candidates, labels = zip(
        *generate_synthetic_findings("quite other words than before".split(), 3000, 9)
    )
    probabilities = model.probabilities(candidates)
    labels = np.array(labels)
    flagged = probabilities >= model.threshold
    assert flagged[labels].mean() >= 0.97 and flagged[~labels].mean() <= 0.05
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_detected_spans_fully_cover_injected_secrets(model):
    snippets = generate_synthetic_snippets(
        "quite other words than before".split(), 3000, 9
    )
    injected = [
        (text, start, end) for text, start, end, is_secret in snippets if is_secret
    ]
    detections = detect_secrets([text for text, *_ in injected], model)
    fully_covered = [
        any(
            span_start <= start and end <= span_end
            for _, span_start, span_end, _ in secrets
        )
        for (_, start, end), secrets in zip(injected, detections)
    ]
    assert np.mean(fully_covered) >= 0.97


def test_higher_target_recall_lowers_threshold(spark):
    rows = [
        (*candidate, label)
        for candidate, label in generate_synthetic_findings([], 1500)
    ]
    rows += [(None, "abc", None, True), ("a", None, "b", True), ("a", "b", "c", None)]
    schema = "before string, value string, after string, is_secret boolean"
    findings = sample_labelled_findings(spark.createDataFrame(rows, schema))
    assert len(findings) == len(rows) - 2
    high_recall_model, low_recall_model = (
        fit_secret_model(findings, recall, steps=15) for recall in (0.99, 0.5)
    )
    assert high_recall_model.threshold < low_recall_model.threshold == 0.5


@pytest.mark.parametrize(
    ("before", "value", "after", "is_secret"),
    [
        ("then use ", "ghp_Zk3Qm8VxT1bN7cRw2YhL5sJd9PfA4gUe6XoK", " to push", True),
        ("Authorization: Bearer ", "r8Kd02LxQmZ7vTn4WbYs91HcEuJ5", "\n", True),
        ("DB_PASS=", "q7!Rm2#xLp9z", "\n", True),
        ("postgres://admin:", "Xr4mQ9zLw2Kt", "@db.example.com", True),
        ("pwd=", "correct-horse-battery-staple", "", True),
        ("postgres://admin:", "sunshine", "@db", True),
        ("postgres://admin:", "P@ss:w0rd123", "@db.example.com", True),
        ("password=", "P@ssw0rd123", "", True),
        ("color: ", "yellow", " and more", False),
        ("order ", "3f2a9c1e-7b4d-4e8a-9c3b-5d6e7f8a9b0c", " was sent", False),
        ("paid with ", "4000123456789010", " today", False),
        ("see ", "docs/getting-started/part2.html", " for more", False),
    ],
)
def test_model_detects_secrets_missed_by_rules(model, before, value, after, is_secret):
    (detections,) = detect_secrets([before + value + after], model)
    expected = [("learned", len(before), len(before + value))] * is_secret
    assert [secret[:3] for secret in detections] == expected


def test_score_is_independent_of_batch_contents_and_size(model, monkeypatch):
    candidates = [candidate for candidate, _ in generate_synthetic_findings([], 40)]
    unbatched_scores = [model.probabilities([candidate])[0] for candidate in candidates]
    monkeypatch.setattr(secret_network, "_SYMBOLS_PER_PASS", 37)
    assert model.probabilities(candidates) == pytest.approx(unbatched_scores, abs=1e-4)


def test_offsets_count_code_points_in_very_long_text(spark, model):
    texts = ["😀 é " * 500_000 + "token=" + "ab12" * 100_000, None, ""]
    detections = collect_column_by_id(
        scan_secrets(make_documents(spark, texts), model), "secrets"
    )
    spans = [
        (secret["kind"], secret["start"], secret["end"]) for secret in detections[0]
    ]
    assert spans == [("assign", 2_000_006, 2_400_006), ("hex", 2_000_006, 2_400_006)]
    assert detections[1] == detections[2] == []
