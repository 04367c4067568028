"""Byte-level BPE tokenization that encodes each distinct word only once per batch."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tariffmill.llm.batches import concat_ranges, run_start_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Standard byte-level pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
SPACE_BYTE = 0x20
# A space followed by a short run of Latin, Greek or Cyrillic text with no trailing whitespace.
SIMPLE_CHUNK_PATTERN = r"^ [!-~\x{A1}-\x{4FF}](\n?[!-~\x{A1}-\x{4FF}]){0,60}$"


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a tokenizer's JSON definition.

    ``path`` defaults to :data:`DEFAULT_TOKENIZER_FILE` in ``$TOKENIZER_DIR``.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    tokenizer_json = file.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(
            f"{file} is not a plain byte-level BPE with its ids in merge order"
        )
    return tokenizer_json


class Encoder:
    """Batch encoder that matches the output of ``tokenizers`` with no special tokens added.

    A byte-level tokenizer never merges across the start of a space that precedes a word, so texts
    are split into *chunks* at those boundaries. Most chunks are common words, which leaves few to
    tokenize after deduplication. Simple chunks are encoded by ``tiktoken`` with the same
    vocabulary, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ranks = _build_byte_ranks(self._tokenizer.get_vocab(with_added_tokens=False))
        self._merger = tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a ``uint32`` array of token ids for each text."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary
        is_simple = self._are_ordinary(distinct)
        simple_ids, simple_counts = self._encode_together(distinct.filter(is_simple))
        fallback_ids = [
            self._encode_alone(chunk.as_py()) for chunk in distinct.filter(~is_simple)
        ]

        ids = np.concatenate([simple_ids, *fallback_ids])
        counts = np.append(simple_counts, np.fromiter(map(len, fallback_ids), np.int64))
        inverse_order = np.argsort(np.argsort(~is_simple, kind="stable"))
        starts, counts = run_start_offsets(counts)[inverse_order], counts[inverse_order]
        codes_by_text = np.split(encoded.indices.to_numpy(), chunk_offsets[1:])
        return [
            ids[concat_ranges(starts[codes], counts[codes])] for codes in codes_by_text
        ]

    def _are_ordinary(self, chunks: pa.Array) -> np.ndarray:
        is_simple = pc.match_substring_regex(chunks, SIMPLE_CHUNK_PATTERN)
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_simple = pc.and_not(
                is_simple, pc.match_substring(chunks, added_token.content)
            )
        return is_simple.to_numpy(zero_copy_only=False)

    def _encode_together(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all chunks and the token count per chunk."""
        data, offsets = _get_bytes_and_offsets(chunks)
        ids = self._merger.encode_to_numpy(data.tobytes().decode())
        token_ends = np.cumsum(self._token_bytes[ids])
        return ids, np.diff(np.searchsorted(token_ends, offsets, side="right"))

    def _encode_alone(self, chunk: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(chunk, add_special_tokens=False).ids, np.uint32
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    strips_spaces = any(
        token["lstrip"] or token["rstrip"] for token in config.get("added_tokens", [])
    )
    has_standard_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    return has_standard_split and not strips_spaces and merge_ids == sorted(merge_ids)


def _build_byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    to_latin1 = dict(enumerate(unprintable, 0x100))
    return {
        token.translate(to_latin1).encode("latin-1"): i
        for token, i in vocabulary.items()
    }


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a chunked view of the texts' bytes and the index of each text's first chunk."""
    data, offsets = _get_bytes_and_offsets(texts.cast(pa.large_string()))
    is_word_start = np.arange(256) > SPACE_BYTE
    is_word_start[list(UNICODE_SPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == SPACE_BYTE)
    is_boundary[space_positions] = is_word_start[data[space_positions + 1]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(bounds, offsets[:-1])


def _get_bytes_and_offsets(
    strings: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
