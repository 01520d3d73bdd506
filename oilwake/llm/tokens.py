"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import functools
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oilwake.llm.arrays import (
    sizes_to_bounds,
    segment_ids,
    segment_positions,
    rebatch_by_text_size,
)
from oilwake.llm.corpus import deduplicate_by_id, select_texts

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_BATCH_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_CACHE_CHUNKS = 256
# Latin, Greek and Cyrillic, excluding combining marks, whose effect depends on adjacent characters.
_ALPHABET = "".join(map(chr, [*range(0x21, 0x300), *range(0x370, 0x483)]))
# Detects whitespace-sensitive tokenizers, which give different ids when encoding this word by word.
_PROBE_TEXT = " It's  a\ttest,\r\nof 12 words\x0b\x0c- été !\n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into pieces of at most ``capacity`` token ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) per
    piece. Each document is encoded as its token ids followed by ``end_id``. Only documents longer
    than ``capacity`` are split, into full pieces and a remainder. The tokenizer file is read on the
    driver and broadcast to the executors.

    Null or empty text is encoded as just ``end_id``. Null and duplicate document ids are handled by
    ``deduplicate_by_id``, other columns are ignored, and empty input gives empty output.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    texts = select_texts(deduplicate_by_id(documents)).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return texts.mapInArrow(
        functools.partial(_pieces, broadcast_state, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word.

    Produces the same ids as the tokenizer, several times faster. Caching requires a tokenizer that
    discards whitespace; otherwise the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = pa.schema(
            {"word": pa.string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()
        letters = self._joining("a")
        punctuation = self._joining(".")
        self._spelling = str.maketrans(letters | punctuation)
        # Include a space, which no word contains, so the character class is never empty.
        patterns = (
            f"([ {re.escape(''.join(chars))}]*+)" for chars in (letters, punctuation)
        )
        self._plain_word = re.compile("".join(patterns))
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        per_word_ids = [
            token_id for word in probe.split() for token_id in self._encode_word(word)
        ]
        self._works_by_word = per_word_ids == self._encode_text(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the offsets between texts."""
        if not self._works_by_word:
            ids = pa.array(map(self._encode_text, texts.to_pylist()), _TOKEN_IDS_TYPE)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = self._look_up(words.flatten())
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        # Build the hash table from the batch's words and probe it with the cache to save memory.
        matches = pc.index_in(self._cache["word"], dict_encoded.dictionary)
        hit_idx = matches.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(dict_encoded.dictionary)), hit_idx)
        new_words = dict_encoded.dictionary.take(miss_idx)
        new_ids = pa.array(
            map(self._encode_word, new_words.to_pylist()), _TOKEN_IDS_TYPE
        )
        ids = pa.concat_arrays(
            [*self._cache["ids"].filter(matches.is_valid()).chunks, new_ids]
        )
        self._remember(pa.table({"word": new_words, "ids": new_ids}))
        return ids.take(
            np.argsort(np.concatenate([hit_idx, miss_idx]))[dict_encoded.indices]
        )

    def _remember(self, entries: pa.Table) -> None:
        self._cache = pa.concat_tables([self._cache, entries])
        # Frequent words tend to appear first, so evict the newer half when the cache is full.
        if self._cache.nbytes > _CACHE_BYTES:
            self._cache = self._cache[: len(self._cache) // 2]
        if self._cache["word"].num_chunks > _CACHE_CHUNKS:
            self._cache = self._cache.combine_chunks()

    def _encode_word(self, word: str) -> list[int]:
        """Encode a word, calling the model directly for plain letters and trailing punctuation."""
        if not (plain_match := self._plain_word.fullmatch(word)):
            return self._encode_text(word)
        parts = (
            part.translate(self._spelling) for part in plain_match.groups() if part
        )
        return [token.id for part in parts for token in self._model.tokenize(part)]

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _joining(self, neighbour: str) -> dict[str, str]:
        """Map characters that stay in one pre-token with ``neighbour`` to their normalized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized_chars = {}
        for character in _ALPHABET if pre_tokenizer else ():
            text = neighbour + character + neighbour
            text = normalizer.normalize_str(text) if normalizer else text
            match pre_tokenizer.pre_tokenize_str(text):
                case [(part, _)] if part[0] == part[-1] == neighbour:
                    normalized_chars[character] = part[1:-1]
        return normalized_chars


def _pieces(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers keep broadcast values between tasks, so storing the encoder there preserves its cache.
    state = shared.value
    if "encoder" not in state:
        state["encoder"] = CachingEncoder(state["definition"])
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        ids, bounds = state["encoder"].encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
        token_counts = np.diff(bounds) + 1
        piece_bounds = sizes_to_bounds(-(-token_counts // capacity))
        text_idx = segment_ids(piece_bounds)
        piece_idx = segment_positions(piece_bounds)
        lengths = np.minimum(token_counts[text_idx] - piece_idx * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": [
                    part.tobytes() for part in np.split(ids, np.cumsum(lengths)[:-1])
                ],
            }
        )
