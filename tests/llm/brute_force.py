"""Brute-force reference implementations that compute the expected output of each operator."""

import math
import re
from collections import Counter
from itertools import combinations


def ascii_lowercase(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def find_benchmark_matches(
    texts: dict[int, str], items: list[tuple], size: int = 10
) -> list[tuple]:
    def split_words(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text or ""))
        )

    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + size], set()).add(item_id)
    results = []
    for doc_id, text in texts.items():
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[words[start : start + length]]
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return results


def spaced_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lowercase(text))


def shingles(text: str, size: int = 5) -> set[tuple]:
    words = spaced_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_near_duplicates(
    texts: dict[int, str], size: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_root, max_root = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def remove_duplicate_substrings(texts: dict[int, str], size: int = 100) -> list[tuple]:
    seen, results = set(), []
    for doc_id, data in zip(texts, map(str.encode, texts.values())):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                duplicate_mask[start : start + size] = b"x" * size
            seen.add(data[start : start + size])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


def ngram_counts(texts, order: int) -> Counter:
    """Count all n-grams up to ``order``. The empty n-gram holds the total word count."""
    return Counter(
        tuple(words[start : start + length])
        for words in map(spaced_words, texts)
        for length in range(order + 1)
        for start in range(len(words) - max(length, 1) + 1)
    )


def backoff_score(
    text: str, counts: Counter, order: int, backoff: float = 0.4
) -> float:
    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else backoff * score_ngram(ngram[1:])
        )

    words = spaced_words(text)
    return sum(
        math.log10(score_ngram(tuple(words[max(0, end - order) : end])))
        for end in range(1, len(words) + 1)
    )
