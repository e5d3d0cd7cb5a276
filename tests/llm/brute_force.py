"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Sequence
from functools import cache

import numpy as np
import xxhash
from tokenizers import Tokenizer

from tierline.llm.tokenizing import tokenizer_file


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def text_counts(text: str) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_repeated_spans(
    texts: Sequence[bytes], window: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), remaining_bytes))
    return results


def simhash(text: str) -> int:
    words = split_words(text.encode().lower().decode())
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(fingerprints: Sequence[tuple[int, int]], radius: int) -> list[int]:
    """Label each (id, unsigned fingerprint) pair with its connected component's smallest id."""
    labels = np.array([doc_id for doc_id, _ in fingerprints])
    bits = np.array([fingerprint for _, fingerprint in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    while (
        updated := np.where(adjacency, labels, labels.max()).min(axis=1)
    ).tolist() != labels.tolist():
        labels = updated
    return labels.tolist()


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(name: str, text: str) -> list[int]:
    return _tokenizer(name).encode(text, add_special_tokens=False).ids


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
