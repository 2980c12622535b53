"""Brute-force reference implementations of the exact corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

Corpus = dict[int, str | None]


def encode_corpus(corpus: Corpus) -> list[tuple[int, bytes]]:
    return [(doc_id, (text or "").encode()) for doc_id, text in sorted(corpus.items())]


def without_repeated_bytes(corpus: Corpus, length: int) -> list[dict]:
    seen, rows = set(), []
    for doc_id, text in encode_corpus(corpus):
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if text[pos : pos + length] in seen:
                mask[pos : pos + length] = b"x" * length
            seen.add(text[pos : pos + length])
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        kept = bytes(byte for byte, is_removed in zip(text, mask) if not is_removed)
        rows.append(
            {"doc_id": doc_id, "n_bytes": len(text), "spans": spans, "kept": kept}
        )
    return rows


def kept_words(corpus: Corpus, length: int) -> dict[int, list[bytes]]:
    seen, deduplicated = set(), {}
    for doc_id, text in encode_corpus(corpus):
        words = text.split()
        ngrams = [
            b" ".join(words[pos : pos + length])
            for pos in range(len(words) - length + 1)
        ]
        duplicate_starts = [pos for pos, ngram in enumerate(ngrams) if ngram in seen]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(length)
        }
        seen.update(ngrams)
        deduplicated[doc_id] = [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]
    return deduplicated


def jaccard_groups(corpus: Corpus, length: int, threshold: str) -> list[dict]:
    shingle_sets = {}
    postings = defaultdict(list)
    adjacency = defaultdict(set)
    for doc_id, text in encode_corpus(corpus):
        words = text.lower().split()
        starts = range(max(len(words) - length + 1, 1) if words else 0)
        shingle_sets[doc_id] = shingles = {
            b" ".join(words[pos : pos + length]) for pos in starts
        }
        for other, overlap in Counter(
            other for s in shingles for other in postings[s]
        ).items():
            if Fraction(
                overlap, len(shingles) + len(shingle_sets[other]) - overlap
            ) >= Fraction(threshold):
                adjacency[doc_id].add(other)
                adjacency[other].add(doc_id)
        for shingle in shingles:
            postings[shingle].append(doc_id)
    roots = {}
    for root in shingle_sets:
        queue = [root]
        for doc_id in queue:
            if doc_id not in roots:
                roots[doc_id] = root
                queue.extend(adjacency[doc_id])
    return [
        {
            "doc_id": i,
            "n_shingles": len(s),
            "component_id": roots[i],
            "n_links": len(adjacency[i]),
        }
        for i, s in shingle_sets.items()
    ]


def normalised_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def common_prefix_length(left: tuple, right: tuple) -> int:
    mismatches = (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def measure_contamination(
    corpus: Corpus, items: list[tuple], length: int = 13
) -> list[dict]:
    ngram_index = defaultdict(list)
    for item_id, text in items:
        words = normalised_words(text)
        for i in range(max(len(words) - length + 1, 1) if words else 0):
            ngram_index[words[i : i + length]].append((item_id, words[i:]))
    ngram_sizes, rows = set(map(len, ngram_index)), []
    for doc_id, text in corpus.items():
        words = normalised_words(text)
        hit_positions = set()
        matched_ids = set()
        longest = 0
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                for item_id, suffix in ngram_index.get(words[i : i + size], ()):
                    hit_positions.update(range(i, i + size))
                    matched_ids.add(item_id)
                    longest = max(
                        longest,
                        common_prefix_length(words[i : i + len(suffix)], suffix),
                    )
        rows.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "hit_words": sorted(hit_positions),
                "item_ids": sorted(map(str, matched_ids - {None})),
                "longest_match": longest,
                "contaminated": bool(hit_positions)
                and 20 * len(hit_positions) >= len(words),
            }
        )
    return rows


def assert_contiguous_sequences(chunks: list[dict], capacity: int) -> int:
    """Assert that chunks are contiguous from 0 and fit the capacity; return the sequence count."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
