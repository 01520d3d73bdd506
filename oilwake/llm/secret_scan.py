"""Scan a corpus for credentials using regex rules, plus a neural network for what they miss."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.llm.arrays import iter_string_batches
from oilwake.llm.corpus import bounded_sample
from oilwake.llm.secret_examples import generate_synthetic_findings
from oilwake.llm.secret_network import Finding, SecretModel
from oilwake.llm.secret_rules import (
    LEARNED_KIND,
    RULE_KINDS,
    Candidate,
    find_assignment_starts,
    find_candidate_spans,
    drop_nested_spans,
    find_rule_spans,
)

_KINDS = (*RULE_KINDS, LEARNED_KIND)
_SECRETS_SCHEMA = "array<struct<kind string, start long, end long, probability double, match_start long>>"
_HOST_NAME = re.compile(r"[\w.-]+\.(?:com|net|org)", re.IGNORECASE)


def scan_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` array column listing the secrets detected in ``text``.

    Each entry has ``kind``, ``start``, ``end``, ``probability`` and ``match_start``. Offsets are in
    code points, and entries are sorted by start and then kind. The model scores every rule match
    and candidate. Rule matches are kept regardless of score; candidates are kept, as ``learned``,
    if they score at or above the model's threshold. No shuffle is required.

    ``match_start`` is the offset of the full match. For an assignment it points to the credential
    name, while ``start`` points to the value; for the other kinds the two are equal.

    Null or empty text yields no secrets. Each row is scanned independently, including duplicates.
    An existing ``secrets`` column is replaced and all other columns pass through. Empty input
    produces empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        return pa.array(
            [
                secrets
                for batch in iter_string_batches(texts)
                for secrets in _find_secret_matches(batch, model)
            ],
            pa.list_(
                pa.struct(
                    fields | {"probability": pa.float64(), "match_start": pa.int64()}
                )
            ),
        )

    return documents.withColumn(
        "secrets", F.arrow_udf(scan_batch, _SECRETS_SCHEMA)(F.make_valid_utf8("text"))
    )


def detect_secrets(texts: list[str], model: SecretModel) -> list[list[tuple]]:
    """Return the secrets in each text as (kind, start, end, probability) tuples."""
    spans = []
    for row, text in enumerate(texts):
        rule_spans = find_rule_spans(text)
        spans += (
            (row, span)
            for span in (*rule_spans, *find_candidate_spans(text, rule_spans))
        )
    spans.sort(
        key=lambda entry: (entry[0], entry[1].start, _KINDS.index(entry[1].kind))
    )
    probabilities = model.probabilities(
        [Candidate.at(texts[row], span) for row, span in spans]
    )
    hits_by_row = [{} for _ in texts]
    for (row, span), probability in zip(spans, probabilities.tolist()):
        if span.kind != LEARNED_KIND or probability >= model.threshold:
            hits_by_row[row][span] = (*span, round(probability, 4))
    secrets = []
    for hits in hits_by_row:
        outermost = set(drop_nested_spans(list(hits)))
        secrets.append(
            [
                hits[span]
                for span in hits
                if span.kind in RULE_KINDS or span in outermost
            ]
        )
    return secrets


def _find_secret_matches(texts: list[str], model: SecretModel) -> Iterator[list[tuple]]:
    """Yield the ``detect_secrets`` results with ``match_start`` appended to each secret."""
    for text, secrets in zip(texts, detect_secrets(texts, model)):
        assignment_starts = find_assignment_starts(text) if secrets else {}
        yield [
            (*secret, assignment_starts.get(secret[:3], secret[1]))
            for secret in secrets
        ]


def sample_labelled_findings(findings: DataFrame, limit: int = 20_000) -> list[Finding]:
    """Sample at most ``limit`` rows of ``before``, ``value``, ``after`` and ``is_secret``.

    Rows with a null value or label are dropped, and null context becomes an empty string.
    """
    labelled = findings.select(*Candidate._fields, "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    sample = bounded_sample(labelled.fillna(""), F.struct(*Candidate._fields), limit)
    return [
        (Candidate(*candidate), bool(label)) for *candidate, label in sample.collect()
    ]


def bootstrap_findings(
    documents: DataFrame,
    max_documents: int = 1000,
    max_bytes: int = 16_384,
    num_synthetic: int = 8000,
) -> list[Finding]:
    """Generate weakly labelled findings for a corpus with no manual labels.

    Samples up to ``max_documents`` texts of at most ``max_bytes`` each. Assignments and access keys
    matched by the rules are labelled positive, and host names negative. Other candidates are
    skipped. To cover secret types that the rules miss, ``num_synthetic`` synthetic credentials and
    hard negatives are added, using words from the sample as context.
    """
    short_docs = documents.select("doc_id", "text").filter(
        F.octet_length("text") <= max_bytes
    )
    texts = [
        row.text
        for row in bounded_sample(short_docs, F.col("doc_id"), max_documents).collect()
    ]
    findings = []
    for text in texts:
        rule_spans = find_rule_spans(text)
        findings += (
            (Candidate.at(text, span), True)
            for span in rule_spans
            if span.kind != "hex"
        )
        candidates = (
            Candidate.at(text, span) for span in find_candidate_spans(text, rule_spans)
        )
        findings += (
            (candidate, False)
            for candidate in candidates
            if _HOST_NAME.fullmatch(candidate.value)
        )
    words = [word for text in texts for word in text.split()]
    return [
        *dict.fromkeys(findings),
        *generate_synthetic_findings(words, num_synthetic),
    ]
