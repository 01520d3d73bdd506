from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from oilwake.llm import queries, substring_dedup
from oilwake.llm.arrays import sizes_to_bounds
from oilwake.llm.compact_windows import (
    PassageRule,
    find_similar_spans_batch,
    compact_windows,
    covered_ranges,
    compute_flank_hashes,
    find_similar_spans,
    sketch,
    compute_sketches,
    mask_to_ranges,
)
from oilwake.llm.substring_dedup import find_repeated_passages, remove_repeated_passages
from oilwake.llm.words import HashSequences
from tests.llm.brute_force import ngrams, split, find_duplicate_word_positions
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column_by_id,
    make_documents,
    generate_text,
    sample,
    words,
)


def test_every_long_subsequence_lies_in_one_window_whose_center_is_its_minimum():
    hashes = np.random.default_rng(1).integers(0, 25, 90).astype(
        np.uint64
    ) << np.uint64(40)
    bounds = np.array([0, 50, 50, 53, 90])
    coverage = Counter()
    for doc_index, left, center, right in compact_windows(hashes, bounds, 6).T:
        doc_hashes = hashes[bounds[doc_index] : bounds[doc_index + 1]]
        assert doc_hashes[center] == doc_hashes[left : right + 1].min()
        endpoints = (
            (i, j) for i in range(left, center + 1) for j in range(center, right + 1)
        )
        coverage.update((doc_index, i, j) for i, j in endpoints if j - i + 1 >= 6)
    sizes = enumerate(np.diff(bounds))
    assert coverage == {
        (t, i, j): 1 for t, n in sizes for i in range(n) for j in range(i + 5, n)
    }


def test_flank_hashes_do_not_cross_document_boundaries():
    tokens = HashSequences(np.arange(1, 8, dtype=np.uint64), np.array([0, 2, 7]))
    flank_hashes = compute_flank_hashes(
        tokens, text=np.array([0, 1, 1, 1]), center=np.array([1, 0, 2, 4]), reach=2
    )
    assert [divmod(packed, 1 << 16) for packed in flank_hashes.tolist()] == [
        (0, 0),
        (0, 5),
        (3, 7),
        (5, 0),
    ]


def test_covered_ranges_match_brute_force_counts():
    group_ids, starts, lengths = (
        np.random.default_rng(2).integers([0, 0, 1], [9, 60, 12], (200, 3)).T
    )
    counts = np.zeros((9, 72), int)
    for group_id, start, length in zip(group_ids, starts, lengths):
        counts[group_id, start : start + length] += 1
    assert sorted(
        covered_ranges(group_ids, starts, starts + lengths, [2, 4]).T.tolist()
    ) == [
        [group_id, depth, *span]
        for group_id in range(9)
        for depth in (2, 4)
        for span in mask_to_ranges(counts[group_id] >= depth).tolist()
    ]


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(12, 2, 60), PassageRule(3, 2, 100)]
)
@pytest.mark.parametrize("vocabulary", [3, 20, 1 << 32])
def test_batched_span_search_matches_per_segment_search(rule, vocabulary):
    rng = np.random.default_rng(3)
    bounds = sizes_to_bounds(rng.integers(rule.tokens, 6 * rule.tokens, 400))
    left, replacements = rng.integers(0, vocabulary, (2, bounds[-1]), np.uint32)
    right = np.where(rng.random(len(left)) < 0.15, replacements, left)
    expected = [
        [segment, *span]
        for segment, (start, stop) in enumerate(pairwise(bounds))
        for span in find_similar_spans(left[start:stop], right[start:stop], rule)
    ]
    assert (
        expected
        and find_similar_spans_batch(left, right, bounds, rule).T.tolist() == expected
    )


def test_batched_sketches_match_per_range_sketches():
    rng = np.random.default_rng(4)
    tokens = rng.integers(-20, 20, 150)
    ranges = np.sort(rng.integers(0, 151, (300, 2)))
    assert compute_sketches(tokens, *ranges.T) == [
        sketch(tokens[start:end]) for start, end in ranges
    ]


def test_query_removes_duplicate_passages_and_preserves_other_text(spark, data_dir):
    texts = sample(data_dir)
    cleaned = collect_by_id(queries.substring_dedup(spark, data_dir))
    must_remove = find_duplicate_word_positions(texts, 50)
    may_remove = find_duplicate_word_positions(texts, 5)
    assert len(cleaned) == len(texts) and len(must_remove) > 10
    for doc_id, row in cleaned.items():
        removed = {
            n for span in row["spans"] for n in range(span["start"], span["end"])
        }
        assert must_remove[doc_id] <= removed and len(removed) == row["n_removed_words"]
        assert len(removed - may_remove[doc_id]) <= 0.1 * len(removed)
        remaining_words = [
            word for n, word in enumerate(split(texts[doc_id])) if n not in removed
        ]
        assert split(row["text"]) == remaining_words


def test_passages_are_removed_at_exact_boundaries_despite_edits(spark):
    passage = words(90, 1)
    variants = [
        passage,
        [word.upper() for word in passage[20:70]],
        [*passage[:45], "changed", *passage[46:]],
        [*passage[:45], "inserted", *passage[45:]],
        [*passage[:45], *passage[46:]],
        passage[:49],
        [word if n % 9 else "changed" for n, word in enumerate(passage)],
    ]
    contexts = [
        (generate_text(30, 10 + n), generate_text(30, 20 + n))
        for n in range(len(variants))
    ]
    texts = [
        f"{a} {' '.join(variant)}\n{b}" for (a, b), variant in zip(contexts, variants)
    ]
    cleaned = collect_column_by_id(
        remove_repeated_passages(make_documents(spark, texts)), "text"
    )
    assert cleaned == {
        n: " ".join(contexts[n]) if 1 <= n <= 4 else texts[n] for n in cleaned
    }


def test_recall_on_passages_at_the_length_threshold(spark):
    passages = [words(50, 1000 + n) for n in range(500)]
    copies = [[*passage[:25], "changed", *passage[26:]] for passage in passages]
    texts = [
        f"{generate_text(40, n)} {' '.join(tokens)}"
        for n, tokens in enumerate([*passages, *copies])
    ]
    duplicate_ids = {
        row.doc_id
        for row in find_repeated_passages(make_documents(spark, texts)).collect()
    }
    assert min(duplicate_ids) >= 500 and len(duplicate_ids) >= 495


def test_finds_duplicate_when_earlier_documents_contain_all_its_shingles(spark):
    passage = words(55, 2)
    fragments = [
        f"{generate_text(99, 100 + n)} {' '.join(shingle)}"
        for n, shingle in enumerate(ngrams(passage, 8))
    ]
    texts = [*fragments, " ".join(passage), " ".join(passage)]
    matches = find_repeated_passages(make_documents(spark, texts)).collect()
    assert {(row.doc_id, row.source_id) for row in matches} == {
        (len(texts) - 1, len(texts) - 2)
    }
    assert {n for row in matches for n in range(row.start, row.end)} == set(range(55))


def test_finds_near_duplicates_when_earlier_documents_contain_all_their_shingles(spark):
    passages = [words(60, 2000 + n) for n in range(90)]
    edits = [(["changed"], 31), (["inserted"], 30), ([], 31)] * 30
    copies = [
        [*tokens[:30], *new_tokens, *tokens[suffix_start:]]
        for tokens, (new_tokens, suffix_start) in zip(passages, edits)
    ]
    shingle_texts = [
        " | ".join(map(" ".join, ngrams(passage, 8))) for passage in passages
    ]
    texts = [
        f"{generate_text(40, n)} {' '.join(tokens)}"
        for n, tokens in enumerate([*passages, *copies])
    ]
    matches = find_repeated_passages(
        make_documents(spark, [*shingle_texts, *texts])
    ).collect()
    assert {(row.doc_id, row.source_id) for row in matches} == {
        (n + 90, n) for n in range(90, 180)
    }


def test_finds_near_duplicates_despite_earlier_forty_word_quotations(spark):
    passages = [words(60, 3000 + n) for n in range(60)]
    edits = [(["changed"], 31), (["inserted"], 30), ([], 31)] * 20
    copies = [
        [*tokens[:30], *new_tokens, *tokens[suffix_start:]]
        for tokens, (new_tokens, suffix_start) in zip(passages, edits)
    ]
    quotations = [
        tokens[start : start + 40] for tokens in passages for start in (0, 10, 20)
    ]
    quotations += quotations[:18] * 100
    texts = [
        f"{generate_text(40, 10_000 + n)} {' '.join(tokens)} {generate_text(40, 20_000 + n)}"
        for n, tokens in enumerate([*quotations, *passages, *copies])
    ]
    spans = collect_column_by_id(
        remove_repeated_passages(make_documents(spark, texts)), "spans"
    )
    expected = enumerate(copies, len(texts) - len(copies))
    assert {n: doc_spans for n, doc_spans in spans.items() if doc_spans} == {
        n: [{"start": 40, "end": 40 + len(copy)}] for n, copy in expected
    }


def test_long_copy_with_thousands_of_deletions_is_almost_fully_removed(spark):
    original = words(200_000, 4)
    copy = [word for n, word in enumerate(original) if n % 70]
    cleaned_df = remove_repeated_passages(
        make_documents(spark, [" ".join(original), " ".join(copy)])
    )
    removed_counts = collect_column_by_id(cleaned_df, "n_removed_words")
    assert removed_counts[0] == 0 and removed_counts[1] > len(copy) - 50


@pytest.fixture
def staged_rows(monkeypatch) -> Counter:
    """Count the rows staged during substring deduplication, keyed by purpose."""
    counts = Counter()
    original_staged = substring_dedup.staged

    def stage_and_count(df, purpose):
        df = original_staged(df, purpose)
        counts[purpose] += df.count()
        return df

    monkeypatch.setattr(substring_dedup, "staged", stage_and_count)
    return counts


def test_repeated_word_runs_are_not_staged_once_per_alignment(spark, staged_rows):
    texts = [
        f"{generate_text(20, n)} {f'{word} ' * 47}"
        for n, word in enumerate(["la", "di"] * 3)
    ]
    texts += ["la " * 47 + "di " * 47, "la " * 47 + "oh " + "di " * 47]
    # Duplicate every document so that all min-hashes are shared and every passage is searched.
    removed_counts = collect_column_by_id(
        remove_repeated_passages(make_documents(spark, texts * 2)), "n_removed_words"
    )
    assert removed_counts == dict(
        enumerate([0] * 7 + [95] + [len(text.split()) for text in texts])
    )
    assert staged_rows["excerpts"] <= len(texts) ** 2


def test_tokens_are_staged_in_batches(spark, staged_rows):
    original = words(20_000, 5)
    edited = [word if n % 60 else "changed" for n, word in enumerate(original)]
    cleaned_df = remove_repeated_passages(
        make_documents(spark, [" ".join(original), " ".join(edited)])
    )
    removed_counts = collect_column_by_id(cleaned_df, "n_removed_words")
    assert removed_counts[0] == 0 and removed_counts[1] > 19_900
    assert 0 < staged_rows["tokens"] + staged_rows["common"] < len(original)


def test_matched_windows_are_staged_in_batches(spark, staged_rows):
    text = generate_text(50_000, 6)
    cleaned_df = remove_repeated_passages(make_documents(spark, [text, text]))
    assert collect_column_by_id(cleaned_df, "n_removed_words") == {0: 0, 1: 50_000}
    assert 0 < staged_rows["matches"] < 5000


def test_handles_edge_case_repetitive_and_very_long_texts(spark):
    long = generate_text(100_000, 3)
    texts = [*EDGE_CASE_TEXTS, long, "la " * 20_000, f"é {long}", "la " * 60]
    cleaned = collect_column_by_id(
        remove_repeated_passages(make_documents(spark, texts)), "text"
    )
    assert cleaned == dict(enumerate([*texts[:-2], "é ", ""]))
