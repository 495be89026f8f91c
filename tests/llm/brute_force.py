"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(tokens: list[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))
    } - {()}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_clusters(
    texts: Mapping[int, str | None], width: int, min_jaccard_pct: int
) -> list[tuple]:
    sets = {
        doc_id: shingles(words((text or "").translate(_ASCII_LOWERCASE_TABLE)), width)
        for doc_id, text in texts.items()
    }

    def is_similar(a: set, b: set) -> bool:
        passes_size_filter = 100 * min(len(a), len(b)) >= min_jaccard_pct * max(
            len(a), len(b), 1
        )
        return passes_size_filter and 100 * len(a & b) >= min_jaccard_pct * len(a | b)

    roots = find_connected_components(
        sets, [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    )
    return sorted(
        (doc_id, len(sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sets
    )


def contained_items(
    texts: Mapping, items: Mapping, width: int, threshold: float
) -> dict[tuple, float]:
    def tokenize(text: str | None) -> list[str]:
        return [
            token
            for word in words(text)
            if (token := "".join(filter(str.isalnum, word.lower())))
        ]

    item_ngrams = {
        item_id: shingles(tokenize(item), width)
        for item_id, item in items.items()
        if tokenize(item)
    }
    widths = {
        item_id: len(next(iter(ngrams))) for item_id, ngrams in item_ngrams.items()
    }
    matches = {}
    for doc_id, text in texts.items():
        doc_ngrams = {
            size: shingles(tokenize(text), size) for size in set(widths.values())
        }
        scores = {
            item_id: len(ngrams & doc_ngrams[widths[item_id]]) / len(ngrams)
            for item_id, ngrams in item_ngrams.items()
        }
        matches |= {
            (doc_id, item_id): containment
            for item_id, containment in scores.items()
            if containment >= threshold
        }
    return matches


def compute_quality_metrics(text: str | None) -> dict[str, int | bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50
        or 100 * len(repeated_positions) > 50 * len(tokens),
    }


def compute_mix_targets(sizes: Mapping, weights: Mapping, max_copies: int = 3) -> dict:
    """Allocate the total size by weight, repeatedly capping sources over their limit and redistributing the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[source] for source in uncapped),
        )
        caps = {source: max_copies * sizes[source] for source in uncapped}
        over_cap = {
            source: cap for source, cap in caps.items() if scale * weights[source] > cap
        }
        if not over_cap:
            return capped | {
                source: float(scale * weights[source]) for source in uncapped
            }
        capped |= over_cap
    return capped
