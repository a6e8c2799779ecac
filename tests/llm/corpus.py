"""Synthetic text generation and pure-Python reference implementations of the operators."""

import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ka lo mi ren tu vas el or shi pé an ud".split()
# Column names that the operators use internally or add, plus some that are hard to quote.
CONFLICTING_COLUMNS = ["carried_0", "input_0", "a.b"]
CONFLICTING_COLUMNS += (
    "rank block row key size own spans kept score ids level words".split()
)


def generate_text(rng, num_words):
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def with_conflicting_columns(rows):
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def untouched(row, *replaced_columns):
    return all(
        row[name] == "mine"
        for name in CONFLICTING_COLUMNS
        if name not in replaced_columns
    )


def to_multiset(rows):
    return Counter(tuple(row) for row in rows)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank_of(doc_id):
    return float("inf") if doc_id is None else doc_id


def mark_duplicate_bytes(rows, window_size=50):
    """For each (id, text), yield its bytes and a mask of windows also seen in an earlier document."""
    texts = [(rank_of(row[0]), (row[1] or "").encode()) for row in rows]
    min_rank_by_window = {}
    for rank, text in sorted(texts):
        for offset in range(len(text) - window_size + 1):
            min_rank_by_window.setdefault(text[offset : offset + window_size], rank)
    for rank, text in texts:
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - window_size + 1):
            if min_rank_by_window[text[offset : offset + window_size]] < rank:
                duplicate_mask[offset : offset + window_size] = b"\1" * window_size
        yield text, bytes(duplicate_mask)


def reference_simhash(text):
    words = [
        re.sub("[A-Z]", lambda match: match[0].lower(), word)
        for word in split_words(text)
    ]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return sum(
        1 << 63 - i
        for i, votes in enumerate(zip(*hash_bits))
        if 2 * votes.count("1") > len(hash_bits)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicate_components(fingerprints, max_distance=3):
    distinct = sorted(set(fingerprints))
    pairs = ((a, b) for i, a in enumerate(distinct) for b in distinct[:i])
    return find_connected_components(
        distinct,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )
