"""Splitting texts into lower-case terms at a chosen set of ASCII characters, inside a task."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tariffmill.llm.batches import EncodedWords


def split_terms(
    texts: pa.Array, gaps: str, breaks: str = ""
) -> tuple[EncodedWords, np.ndarray]:
    """The terms of texts that are not null, with A-Z in lower case, and where pieces start.

    A space or one of ``gaps`` ends a term. A line feed, one of ``breaks`` or the end of a text
    also ends a *piece*. For each of these the second result has the number of the term after it.
    """
    table = bytes.maketrans(
        (ascii_uppercase + gaps + breaks).encode("ascii"),
        (ascii_lowercase + " " * len(gaps) + "\n" * len(breaks)).encode("ascii"),
    )
    joined = b"\n".join(
        [b"", *texts.cast(pa.large_binary()).to_pylist(), b""]
    ).translate(table)
    characters = np.frombuffer(joined, np.uint8)
    is_break = characters == ord("\n")
    is_between = is_break | (characters == ord(" "))
    edges = np.flatnonzero(is_between[1:] != is_between[:-1]) + 1
    starts = edges[::2].copy()

    offsets = np.append(0, np.cumsum(edges[1::2] - starts))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(joined.translate(None, b" \n")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    terms = EncodedWords(
        encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string()), counts
    )
    return terms, np.searchsorted(starts, np.flatnonzero(is_break))
