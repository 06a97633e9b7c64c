"""Brute-force reference implementations of the operators over (doc_id, text) rows."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WHITESPACE = " \t\n\v\f\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def line_dedup(rows, min_chars=40, min_documents=5):
    """Return (doc_id, deduplicated text, line count, dropped line count) for each row."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            doc_ids_by_line[line.strip(WHITESPACE).translate(_LOWER)].add(doc_id)

    def should_keep(doc_id, line):
        key = line.strip(WHITESPACE).translate(_LOWER)
        is_common = len(key) >= min_chars and len(doc_ids_by_line[key]) >= min_documents
        return doc_id is None or not is_common or doc_id == max(doc_ids_by_line[key])

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def substring_dedup(rows, width=13):
    """Return (doc_id, deduplicated text, word count, removed word count) for each row."""
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(split_words(text), width):
            first_doc_by_window.setdefault(window, doc_id)
    results = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed_positions.update(range(start, start + width))
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append(
            (doc_id, text and deduped_text, len(words), len(removed_positions))
        )
    return results


def build_shingles(text, width=5):
    words = split_words((text or "").translate(_LOWER))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def jaccard_pairs(rows, width=5, threshold="0.8"):
    """Return the pairs of distinct ids whose Jaccard similarity meets the threshold, smaller id first.

    Only texts that share a shingle are compared, since all other pairs have zero similarity.
    """
    shingle_sets = [
        (doc_id, build_shingles(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    inverted_index = defaultdict(list)
    for row_index, (_, shingles) in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    overlaps = Counter()
    for postings, shingle_count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(postings, 2):
            overlaps[pair] += shingle_count
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    return {
        (
            min(shingle_sets[a][0], shingle_sets[b][0]),
            max(shingle_sets[a][0], shingle_sets[b][0]),
        )
        for (a, b), overlap in overlaps.items()
        if shingle_sets[a][0] != shingle_sets[b][0]
        and overlap * denominator
        >= numerator * (len(shingle_sets[a][1]) + len(shingle_sets[b][1]) - overlap)
    }


def jaccard_components(rows, width=5, threshold="0.8"):
    """Return (doc_id, shingle count, connected component id) for each row."""
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for pair in jaccard_pairs(rows, width, threshold):
        low, high = sorted(map(find_root, pair))
        if low != high:
            parents[high] = low
    return [
        (doc_id, len(build_shingles(text, width)), find_root(doc_id))
        for doc_id, text in rows
    ]


def find_base_secrets(text):
    """Return a (kind, start, end) span for each secret, sorted by start offset."""
    name_pattern = "|".join(
        re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", name)
        for name in _SECRET_NAMES
    )
    assignments = re.finditer(
        f"({name_pattern})[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text or ""
    )
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 6]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


_SECRET_NAMES = ("password", "passwd", "secret", "token", "api_?key")


def base_quality_metrics(text):
    """Return the word, word character, symbol, duplicate line and repeated word counts, and whether base rules fail."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )
