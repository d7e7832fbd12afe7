"""Hashed word shingles of many texts at once."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that nearby inputs share no pattern (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text starts; A-Z count as lower case, NULL as empty."""
    # ascii_lower misplaces the values of a sliced array, hence the copy.
    spaced = pc.ascii_lower(pa.concat_arrays([texts.fill_null("").cast(pa.large_string())]))
    for space in "\t\n\v\f\r":
        spaced = pc.replace_substring(spaced, space, " ")
    lists = pc.split_pattern(spaced, " ")
    flat, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.cumsum(filled)))[offsets]
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return (known[coded.indices.to_numpy()] if len(known) else np.empty(0, np.uint64)), starts


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    Shingles are five words in a row; a text of one to four words is one shingle.
    """
    hashes, starts = word_hashes(texts)
    joined = np.zeros(max(len(hashes) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        joined = mix(joined + hashes[k : k + len(joined)])
    sets = []
    for start, end in zip(starts, starts[1:]):
        if end - start >= SHINGLE:
            sets.append(np.unique(joined[start : end - SHINGLE + 1]))
        else:
            short = np.zeros(min(end - start, 1), np.uint64)
            for k in range(start, end):
                short = mix(short + hashes[k : k + 1])
            sets.append(short)
    return sets
