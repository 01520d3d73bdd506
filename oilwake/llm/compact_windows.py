"""Compact windows (Peng, Wang and Deng, 2023): the arithmetic that runs inside tasks.

Under one hash function, a node of the Cartesian tree of a token sequence is the minimum of the
range ``left`` to ``right`` below it. All subsequences of that range that include the node, its
``center``, share their min-hash, so one row stands for quadratically many of them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from oilwake.llm.arrays import sizes_to_bounds, splitmix64, segment_positions
from oilwake.llm.words import HashSequences

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
# The bits of a value of ``flanks`` that stand for the left side, and those for the right.
FLANK_MASKS = (~0xFFFF, 0xFFFF)
# A sketch of some tokens is this many 64-bit numbers.
SKETCH_PARTS = 4


@dataclass(frozen=True)
class PassageRule:
    """When a passage counts as a repeat, and how candidates are sought.

    Tokens are shingles of ``shingle_words`` words. Two stretches of ``min_words`` words are
    candidates if at least ``min_agreeing`` of their ``hashes`` min-hashes agree, and near
    duplicates if the Jaccard similarity of their tokens is at least ``percent / 100``.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 6
    min_agreeing: int = 2
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.shingle_words < self.min_words
            and 0 < self.min_agreeing <= self.hashes
        ):
            raise ValueError(
                "Need shingles shorter than a passage, and 1 to all hashes to agree"
            )

    @property
    def tokens(self) -> int:
        """How many tokens the shortest passage has."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """How many tokens two shortest passages must share to be near duplicates."""
        return -(-2 * self.tokens * self.percent // (100 + self.percent))

    @property
    def slack(self) -> int:
        """How many tokens of a shortest passage its near duplicate may lack."""
        return self.tokens - self.min_shared


def compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Rows of text number, left, center and right: a column per node over ``min_tokens`` or more.

    The trees of all texts are built together, one level at a time. Equal hashes are ordered by a
    scrambled position, which keeps the tree of a repetitive text shallow and also tells where a
    minimum lies.
    """
    priorities = np.append(hashes, np.uint64(0)).astype("<u8", copy=False)
    priorities.view("<u4")[:-2:2] = segment_positions(bounds).astype(
        np.uint32
    ) * np.uint32(_HASH_MULTIPLIER)
    text = np.arange(len(bounds) - 1)
    left = np.zeros_like(text)
    right = np.diff(bounds) - 1
    levels = [np.empty((4, 0), np.int64)]
    while (wide := right - left + 1 >= min_tokens).any():
        text = text[wide]
        left = left[wide]
        right = right[wide]
        ranges = _interleave(bounds[text] + left, bounds[text] + right + 1)
        minima = np.minimum.reduceat(priorities[: ranges[-1] + 1], ranges)[::2]
        center = (minima * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK).astype(
            np.int64
        )
        levels.append(np.stack([text, left, center, right]))
        text = text.repeat(2)
        left = _interleave(left, center + 1)
        right = _interleave(center - 1, right)
    return np.hstack(levels)


def compute_flank_hashes(
    tokens: HashSequences, text: np.ndarray, center: np.ndarray, reach: int
) -> np.ndarray:
    """16 bits each of the tokens ``reach`` before and after every center; 0 outside its text."""

    def bits(place: np.ndarray) -> np.ndarray:
        inside = (place >= 0) & (place < np.diff(tokens.bounds)[text])
        hashes = tokens.hashes.take(tokens.bounds[text] + place, mode="clip")
        return np.where(inside, hashes & 0xFFFF, 0).astype(np.uint32)

    return (bits(center - reach) << 16 | bits(center + reach)).view(np.int32)


def covered_ranges(
    group: np.ndarray, starts: np.ndarray, ends: np.ndarray, depths: Sequence[int]
) -> np.ndarray:
    """Rows of group, depth, start and end: the maximal ranges under so many of a group's intervals.

    Places are 32-bit and not negative. Starts sort before ends, so ranges that touch become one.
    """
    edges = np.concatenate([starts, ends]) + (np.tile(group, 2) << 31)
    events = np.sort(edges << 1 | np.repeat([0, 1], len(group)))
    closes = events & 1
    level = np.cumsum(1 - 2 * closes) + closes
    found = []
    for depth in set(depths):
        first, last = (events[level == depth] >> 1).reshape(-1, 2).T
        owner, start = np.divmod(first, 1 << 31)
        ranges = np.stack(
            [owner, np.full_like(owner, depth), start, start + last - first]
        )
        found.append(ranges[:, first < last])
    return np.hstack(found)


def find_similar_spans(
    mine: np.ndarray, theirs: np.ndarray, rule: PassageRule
) -> list[tuple[int, int]]:
    """The half-open ranges of words in ``mine`` that repeat the aligned tokens ``theirs``.

    Every shortest passage is held against the one at the same place. Those that are similar enough
    are merged, and trimmed to shared tokens so that no original word at their edges is lost.
    """
    same = mine == theirs
    extra_words = rule.shingle_words - 1
    if same.all():
        return [(0, len(mine) + extra_words)]
    aligned = np.flatnonzero(same)
    rest = np.flatnonzero(~same)
    _, here, there = np.intersect1d(mine[rest], theirs[rest], return_indices=True)
    here = np.append(aligned, rest[here])
    there = np.append(aligned, rest[there])

    # A pair of equal tokens counts for the passages that hold both.
    starts = len(mine) - rule.tokens + 1
    shared = _coverage_depth(
        np.maximum(here, there) - rule.tokens + 1, np.minimum(here, there) + 1, starts
    )
    return _merge_passages(shared, np.sort(here), rule)


def find_similar_spans_batch(
    mine: np.ndarray, theirs: np.ndarray, bounds: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Rows of stretch number, start and end: the ``similar_spans`` of many stretches at once.

    Every stretch is at least as long as the shortest passage.
    """

    def stretch_of(place: np.ndarray) -> np.ndarray:
        return bounds.searchsorted(place, "right") - 1

    same = mine == theirs
    rest = np.flatnonzero(~same)
    own = stretch_of(rest) << 32
    _, here, there = np.intersect1d(
        own | mine[rest], own | theirs[rest], return_indices=True
    )
    here, there = rest[here], rest[there]

    # A token out of line is lacking in all its passages but those that hold its equal too.
    lacking = _coverage_depth(rest - rule.tokens + 1, rest + 1, len(mine))
    lacking -= _coverage_depth(
        np.maximum(here, there) - rule.tokens + 1,
        np.minimum(here, there) + 1,
        len(mine),
    )
    similar = lacking <= rule.slack
    similar[bounds[1:, None] - np.arange(1, rule.tokens)] = False

    firsts, lasts = (mask_to_ranges(similar) - [0, 1]).T
    stretch = stretch_of(firsts)
    apart = np.ones(len(firsts) + 1, bool)
    apart[1:-1] = (firsts[1:] - lasts[:-1] > rule.tokens) | (
        stretch[1:] != stretch[:-1]
    )
    stretch = stretch[apart[:-1]]
    firsts = firsts[apart[:-1]]
    lasts = lasts[apart[1:]]
    same[here] = True
    matched = np.flatnonzero(same)
    starts = matched[matched.searchsorted(firsts)]
    ends = matched[matched.searchsorted(lasts + rule.tokens) - 1] + rule.shingle_words
    spans = np.stack([stretch, starts - bounds[stretch], ends - bounds[stretch]])
    return spans[:, ends - starts >= rule.min_words]


def subtract_ranges(ranges: np.ndarray, covers: np.ndarray, size: int) -> np.ndarray:
    """The ``true_ranges`` in some of the ``ranges`` and in no cover. Both are starts over ends."""
    return mask_to_ranges(
        (_coverage_depth(*ranges, size) > 0) & (_coverage_depth(*covers, size) == 0)
    )


def mask_to_ranges(mask: np.ndarray) -> np.ndarray:
    """Rows of start and end: the maximal half-open ranges in which ``mask`` holds."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2)


def find_open_gaps(
    holders: np.ndarray, removed: np.ndarray, rule: PassageRule
) -> Iterator[tuple[int, int, np.ndarray]]:
    """The ranges of words that some source might yet remove, each with the tokens to look up.

    ``holders`` counts the occurrences of every token, but is 0 if no earlier text has it. A source
    that removes any word of a range holds one of the tokens at the places given with it.
    """
    extra_words = rule.shingle_words - 1
    slack = rule.slack
    known = holders > 0
    every = np.arange(len(holders))
    for start, end in _max_removable_spans(known, rule):
        for first, stop in mask_to_ranges(~removed[start:end]) + start:
            # A source misses at most ``slack`` tokens of a passage, so it has one of any more.
            lowest = max(first - rule.min_words + 1, 0)
            around = holders[lowest : stop + rule.tokens - 1]
            passages = np.lib.stride_tricks.sliding_window_view(around, rule.tokens)
            viable = np.flatnonzero(
                np.count_nonzero(passages, axis=1) >= rule.min_shared
            )
            rarest = np.argsort(passages[viable], kind="stable")[:, : slack + 1]
            # It also has a token close by on either side of each word that it removes.
            # Unless it can bridge the whole gap, one of those overlaps the gap.
            beyond = 2 * slack if stop - first + extra_words <= 2 * slack else 0
            choices = (
                np.unique(rarest + viable[:, None] + lowest),
                every[max(first - extra_words, 0) : stop + beyond],
                every[max(first - extra_words - beyond, 0) : stop],
            )
            cheapest = min(choices, key=lambda choice: holders[choice].sum())
            yield int(first), int(stop), cheapest[known[cheapest]]


def find_gap_closing_spans(
    mine: np.ndarray,
    theirs: np.ndarray,
    anchors: np.ndarray,
    gap: np.ndarray,
    rule: PassageRule,
) -> Iterator[tuple[int, int]]:
    """The ``similar_spans`` that remove words marked in ``gap``, however ``theirs`` is aligned.

    Every alignment in which one of the tokens at ``anchors`` meets its equal is tried, the most
    frequent first, for as long as a word is left that these tokens could remove.
    """
    left = np.zeros_like(gap)
    ordered = np.sort(theirs)
    held = ordered.take(ordered.searchsorted(mine), mode="clip") == mine
    for start, end in _max_removable_spans(held, rule):
        left[start:end] = gap[start:end]
    if not left.any():
        return
    anchor, there = np.nonzero(mine[anchors, None] == theirs)
    shifts, votes = np.unique(there - anchors[anchor], return_counts=True)
    # Out of line, a token counts only once.
    fewest_aligned = rule.min_shared - len(np.unique(mine[held]))
    for shift in shifts[np.argsort(-votes, kind="stable")].tolist():
        first = max(-shift, 0)
        stop = min(len(mine), len(theirs) - shift)
        if stop - first < rule.tokens:
            continue
        aligned = theirs[first + shift : stop + shift]
        if np.count_nonzero(mine[first:stop] == aligned) < fewest_aligned:
            continue
        for start, end in find_similar_spans(mine[first:stop], aligned, rule):
            if left[first + start : first + end].any():
                left[first + start : first + end] = False
                yield first + start, first + end
        if not left.any():
            return


def sketch(tokens: np.ndarray) -> list[int]:
    """A Bloom filter of 64-bit tokens, in which every further copy of one sets another bit.

    A text lacks at least as many of the tokens as its own sketch lacks of these bits.
    """
    ordered = np.sort(tokens.view(np.uint64))
    copy = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
    bits = np.zeros(64 * SKETCH_PARTS, bool)
    bits[splitmix64(ordered + copy.astype(np.uint64)) % len(bits)] = True
    return np.packbits(bits).view(np.int64).tolist()


def compute_sketches(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[list[int]]:
    """The ``sketch`` of each of many short, half-open ranges of the tokens."""
    steps = np.arange((ends - starts).max(initial=0))
    inside = steps < (ends - starts)[:, None]
    ordered = tokens.view(np.uint64).take(starts[:, None] + steps, mode="clip")
    ordered[~inside] = np.iinfo(np.uint64).max
    ordered.sort()
    firsts = np.zeros(ordered.shape, np.int64)
    firsts[:, 1:] = (ordered[:, 1:] != ordered[:, :-1]) * steps[1:]
    ordered += (steps - np.maximum.accumulate(firsts, axis=1)).view(np.uint64)
    bits = np.zeros((len(starts), 64 * SKETCH_PARTS), bool)
    bits[inside.nonzero()[0], splitmix64(ordered[inside]) % bits.shape[1]] = True
    return np.packbits(bits, axis=1).view(np.int64).tolist()


def _max_removable_spans(held: np.ndarray, rule: PassageRule) -> list[tuple[int, int]]:
    """All that a source could remove if it has only the tokens marked in ``held``."""
    so_far = sizes_to_bounds(held)
    shared = so_far[rule.tokens :] - so_far[: -rule.tokens]
    return _merge_passages(shared, np.flatnonzero(held), rule)


def _merge_passages(
    shared: np.ndarray, matched: np.ndarray, rule: PassageRule
) -> list[tuple[int, int]]:
    """The words of the passages with enough ``shared`` tokens, trimmed to ``matched`` places."""
    similar = np.flatnonzero(shared >= rule.min_shared)
    if not len(similar):
        return []
    breaks = np.flatnonzero(similar[1:] - similar[:-1] > rule.tokens)
    firsts = matched.searchsorted([similar[0], *similar[breaks + 1]])
    stops = matched.searchsorted(similar[[*breaks, -1]] + rule.tokens)
    spans = zip(
        matched[firsts].tolist(), (matched[stops - 1] + rule.shingle_words).tolist()
    )
    return [(start, end) for start, end in spans if end - start >= rule.min_words]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    both = np.empty(2 * len(even), even.dtype)
    both[::2], both[1::2] = even, odd
    return both


def _coverage_depth(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """How many of the half-open ranges cover each of the places from 0 to ``size - 1``."""
    starts = np.minimum(np.maximum(starts, 0), size)
    ends = np.minimum(np.maximum(ends, starts), size)
    steps = np.bincount(starts, minlength=size + 1)
    np.subtract.at(steps, ends, 1)
    return steps.cumsum(out=steps)[:size]
