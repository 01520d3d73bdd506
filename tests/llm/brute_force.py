"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def split(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def ngrams(items: list, length: int) -> list[tuple]:
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def shingles(text: str | None) -> set[tuple]:
    words = split(text)
    return set(ngrams(words, min(len(words), 5))) if words else set()


def components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_groups(texts: dict, percent: int) -> dict:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        min_size, max_size = sorted([len(left), len(right)])
        overlap = len(left & right) if 100 * min_size >= percent * max_size else 0
        return overlap > 0 and 100 * overlap >= percent * (
            min_size + max_size - overlap
        )

    return components(
        sets, (ids for ids in combinations(sets, 2) if is_similar(*map(sets.get, ids)))
    )


def long_or_common_lines(texts: dict, min_chars: int, min_docs: int) -> set:
    line_sets = (
        {line.strip(" \t\r") for line in (text or "").split("\n")}
        for text in texts.values()
    )
    doc_freq = Counter(line for lines in line_sets for line in lines)
    return {
        line
        for line in doc_freq
        if len(line) >= min_chars or doc_freq[line] >= min_docs
    }


def without_repeated_lines(texts: dict, min_lines: int, single_lines=()) -> dict:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\r"))
        ]
        for window in ngrams(non_blank, min_lines):
            line_numbers, content = zip(*window)
            if content in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
        for line_number, line in non_blank:
            if line in seen and line in single_lines:
                removed.add(line_number)
            seen.add(line)
        cleaned[doc_id] = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return cleaned


def find_duplicate_word_positions(texts: dict, length: int) -> dict:
    """Return each document's word positions covered by an n-gram seen in an earlier document."""
    seen, positions = set(), defaultdict(set)
    for doc_id, text in sorted(texts.items()):
        hashes = list(map(hash, ngrams(split(text), length)))
        for start in (i for i, ngram_hash in enumerate(hashes) if ngram_hash in seen):
            positions[doc_id].update(range(start, start + length))
        seen.update(hashes)
    return positions


def benchmark_hits(text: str | None, items: list[tuple]) -> tuple[int, set, set]:
    """Return the word count, matched word positions and matching benchmark item IDs."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = split(text, pattern)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(len(item := split(item, pattern)), 10)
        item_ngrams = set(ngrams(item, size)) if size else set()
        for start in (
            i for i, ngram in enumerate(ngrams(words, size)) if ngram in item_ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return len(words), hit_positions, matched_ids - {None}


def min_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(min_bin_count(rest, capacity, placement) for placement in placements)
