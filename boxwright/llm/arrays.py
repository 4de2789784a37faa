"""NumPy kernels for tokenising a chunk of texts and hashing the words."""

import string
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE_SPACE = b" \t\n\v\f\r"
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()

# Tables for ``bytes.translate`` that lowercase ASCII letters and map word delimiters to spaces.
WHITESPACE_WORD_TABLE = bytes(
    32 if byte in _WHITE_SPACE else byte for byte in range(256)
).lower()
ALPHANUMERIC_WORD_TABLE = bytes(
    byte if byte in _ALPHANUMERIC or byte > 127 else 32 for byte in range(256)
).lower()

LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end of the data."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups with the given sizes (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the group sizes, return each element's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        group_offsets(counts), counts
    )


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def folded(texts: Sequence[bytes]) -> list[bytes]:
    """NFKC-normalise and casefold non-ASCII texts, replacing non-ASCII word delimiters with spaces.

    This complements ``ALPHANUMERIC_WORD_TABLE``, which only normalises ASCII characters.
    """
    casefolded = [
        (
            text
            if text.isascii()
            else unicodedata.normalize("NFKC", text.decode(errors="replace"))
            .casefold()
            .encode()
        )
        for text in texts
    ]
    normalized = pc.replace_substring_regex(
        pa.array(casefolded, pa.large_string()), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return normalized.cast(pa.large_binary()).to_pylist()


def hash_words(
    texts: Sequence[bytes], translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, in order, and the word count of each text."""
    data = b" ".join(texts).translate(translation_table)
    starts, ends = find_true_runs(np.frombuffer(data, np.uint8) != 32)
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_word_ids = np.flatnonzero(lengths > 8)
    group_ids, positions = expand_groups((lengths[long_word_ids] - 1) // 8)
    word_ids = long_word_ids[group_ids]
    offsets = 8 * positions + 8
    blocks = (
        windows[starts[word_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
    )
    np.add.at(hashes, word_ids, mix64(blocks ^ mix64(offsets.view(np.uint64))))

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def hash_word_prefixes(
    texts: Sequence[bytes], translation_table: bytes, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of word prefixes and the index of the text each came from.

    ``lengths`` are prefix lengths in bytes (at most 8). Lengths that exceed a word's length are skipped for that word.
    """
    data = b" ".join(texts).translate(translation_table)
    starts, ends = find_true_runs(np.frombuffer(data, np.uint8) != 32)
    text_ids = np.searchsorted(
        np.cumsum([len(text) + 1 for text in texts]), starts, "right"
    )
    lengths = np.array(lengths, np.int64)
    word_ids, length_ids = np.nonzero((ends - starts)[:, None] >= lengths)
    return (
        mix64(
            uint64_windows(data)[starts][word_ids] & LOW_BYTE_MASKS[lengths][length_ids]
        ),
        text_ids[word_ids],
    )
