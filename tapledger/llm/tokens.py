"""Encode text as token ids using a ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
import os
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tapledger.errors import ConfigurationError
from tapledger.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 32
_PIECES_PER_CALL = 256


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE tokenizer under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("pass a tokenizer file or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BroadcastEncoder:
    """Broadcasts a tokenizer definition once, so executors do not need a copy of the file."""

    def __init__(
        self, spark: SparkSession, tokenizer_file: str | None, end_id: int
    ) -> None:
        definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
            encoding="utf-8"
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end_id = end_id

    def get(self) -> TextEncoder:
        """Return this process's encoder, cached on the broadcast value for reuse by later tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = TextEncoder(state["definition"], self._end_id)
        return state["encoder"]


class TextEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    A plain byte-level tokenizer never merges a word with the whitespace or punctuation after it.
    For such tokenizers, texts are split at those boundaries and each distinct piece is tokenised
    once, which yields the same ids several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        self._is_cuttable = _is_plain_byte_level(json.loads(definition))
        self._tokenizer: Tokenizer | None = None
        self._token_bytes = np.zeros(0, np.int64)
        self._known: dict[str, bytes] = {}

    def largest_id(self) -> int:
        """Return the largest token id that :meth:`encode` can produce."""
        return max(
            self._end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        if self._tokenizer is None:
            self._load()
        ids, offsets = (
            self._by_piece(texts) if self._is_cuttable else self._by_text(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _load(self) -> None:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return _concat_token_ids(encodings), lengths_to_offsets(
            np.fromiter(map(len, encodings), np.int64)
        )

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)

        pieces = (
            build_binary_array(data, split_points)
            .view(pa.large_string())
            .dictionary_encode()
        )
        distinct_piece_ids = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False)
        )
        id_bytes, piece_offsets = get_bytes_and_offsets(
            distinct_piece_ids.take(pieces.indices)
        )
        token_offsets = (
            piece_offsets[np.searchsorted(split_points, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return id_bytes.view(TOKEN_ID_DTYPE), token_offsets

    def _look_up(self, pieces: np.ndarray) -> pa.Array:
        piece_ids = np.fromiter(map(self._known.get, pieces), object, len(pieces))
        cache_misses = np.flatnonzero(~piece_ids.astype(bool))
        new_pieces = pieces[cache_misses].tolist()
        piece_ids[cache_misses] = new_ids = self._tokenise(new_pieces).to_numpy(
            zero_copy_only=False
        )
        if len(self._known) > _MAX_CACHED_PIECES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_PIECES // 2))
        new_entries = zip(new_pieces, new_ids, strict=True)
        self._known.update(
            entry for entry in new_entries if len(entry[0]) <= _MAX_CACHED_PIECE_LENGTH
        )
        return pa.array(piece_ids, pa.large_binary())

    def _tokenise(self, pieces: list[str]) -> pa.Array:
        """Tokenise pieces in batches, using byte lengths to split the ids back out per piece."""
        batches = [
            pieces[i : i + _PIECES_PER_CALL]
            for i in range(0, len(pieces), _PIECES_PER_CALL)
        ]
        ids = _concat_token_ids(
            self._tokenizer.encode_batch_fast(
                batches, is_pretokenized=True, add_special_tokens=False
            )
        )
        _, byte_offsets = get_bytes_and_offsets(pa.array(pieces, pa.large_string()))
        return build_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), byte_offsets),
        )


def _concat_token_ids(encodings: list[Encoding]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
    )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type", "BPE") == "BPE"
        and not any(
            map(
                model.get,
                ("continuing_subword_prefix", "end_of_word_suffix", "dropout"),
            )
        )
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
        and not any(map(_crosses_split_point, added_tokens))
    )


def _crosses_split_point(added_token: dict) -> bool:
    is_context_dependent = any(
        map(added_token.get, ("lstrip", "rstrip", "single_word"))
    )
    content = added_token["content"].encode()
    return (
        is_context_dependent
        or content.isspace()
        or _find_safe_split_points(np.frombuffer(content, np.uint8)).any()
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets ``0..len(data)`` marking guaranteed token boundaries."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    # Neither visible ASCII nor U+00C0 to U+07FF contains whitespace.
    prev_is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    prev_is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    prev_is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    next_is_space = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    next_is_punctuation = (next_bytes >= ord("!")) & (next_bytes <= ord("/"))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (prev_is_visible & next_is_space) | (
        prev_is_letter & next_is_punctuation
    )
    return is_split_point
