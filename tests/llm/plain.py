"""Naive reference implementations. The first two fields of each input row are its ID and text."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest


def to_signed_int64(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def nulls_last(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def split_on_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


@cache
def library_encoder(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def token_counts(rows: list[tuple], name: str) -> list[tuple]:
    encode = library_encoder(name)
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    return [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts]


def token_stream(rows: list[tuple], name: str, end_id: int) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return nulls_last(row[0]), to_signed_int64(
            xxh64_intdigest((row[1] or "").encode(), 42)
        )

    stream, offset = [], 0
    for doc_id, text, *_ in sorted(rows, key=sort_key):
        token_ids = [*library_encoder(name)(text or ""), end_id]
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        stream.append((doc_id, offset, len(token_ids), checksum, token_ids))
        offset += len(token_ids)
    return stream


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def components(pairs) -> set[frozenset]:
    groups = {}
    for a, b in pairs:
        if b not in groups.get(a, ()):
            merged = frozenset({a, b}).union(groups.get(a, ()), groups.get(b, ()))
            groups |= dict.fromkeys(merged, merged)
    return set(groups.values())


def hamming_components(fingerprints, radius: int) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return components(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    )


def simhash_groups(
    rows: list[tuple], shingle_words: int = 3, radius: int = 3
) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text, shingle_words)) for doc_id, text, *_ in rows]
    groups = hamming_components(
        [fingerprint for _, fingerprint in fingerprints], radius
    )

    def get_min_id(fingerprint: int) -> int | None:
        group = next((group for group in groups if fingerprint in group), {fingerprint})
        return min(
            (doc_id for doc_id, other in fingerprints if other in group), key=nulls_last
        )

    return [
        (doc_id, fingerprint, get_min_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]


def contamination(
    rows: list[tuple], benchmark: list[tuple], window_words: int = 10
) -> list[tuple]:
    ngram_index = {}
    for item_id, text in benchmark:
        words = alphanumeric_words(text)
        for i in range(max(len(words) - window_words + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[i : i + window_words]), set()).add(
                item_id
            )
    results = []
    for doc_id, text, *_ in rows:
        words = alphanumeric_words(text)
        matched = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for i in range(len(words) - length + 1):
                if matching_ids := ngram_index.get(tuple(words[i : i + length])):
                    matched.update(range(i, i + length))
                    item_ids |= matching_ids
        sorted_ids = [None] * (None in item_ids) + sorted(map(str, item_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(matched),
                tuple(sorted(matched)),
                tuple(sorted_ids),
            )
        )
    return results


def exact_groups(rows: list[tuple]) -> list[tuple]:
    texts = [
        (doc_id, text or "", "".join(split_on_whitespace(text)))
        for doc_id, text, *_ in rows
    ]
    results = []
    for doc_id, text, key in texts:
        group = [other for other in texts if other[2] == key]
        canonical = min(group, key=lambda other: (-len(other[1]), nulls_last(other[0])))
        digest = hashlib.sha256(key.encode()).hexdigest()
        results.append(
            (doc_id, canonical[0], len(group), canonical == (doc_id, text, key), digest)
        )
    return results


def backoff_scores(
    rows: list[tuple], training_rows=None, order: int = 3
) -> list[tuple]:
    def count_ngrams(words: list[bytes]) -> Counter:
        counts = Counter({(): len(words)})
        for n in range(1, order + 1):
            counts.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
        return counts

    corpus_counts, results = Counter(), []
    for _, text, *_ in rows if training_rows is None else training_rows:
        corpus_counts.update(count_ngrams(alphanumeric_words(text)))

    def score_ngram(ngram: tuple, held_out_counts: Counter) -> float:
        if not ngram:
            return 1 / (corpus_counts[()] - held_out_counts[()] + 1)
        if count := corpus_counts[ngram] - held_out_counts[ngram]:
            return count / (corpus_counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
        return 0.4 * score_ngram(ngram[1:], held_out_counts)

    for doc_id, text, *_ in rows:
        words = alphanumeric_words(text)
        held_out_counts = count_ngrams(words) if training_rows is None else Counter()
        ngrams = [
            tuple(words[max(i + 1 - order, 0) : i + 1]) for i in range(len(words))
        ]
        n_unseen = sum(
            corpus_counts[ngram[-1:]] == held_out_counts[ngram[-1:]] for ngram in ngrams
        )
        n_backed_off = sum(
            corpus_counts[ngram] == held_out_counts[ngram] for ngram in ngrams
        )
        log_score = sum(
            math.log10(score_ngram(ngram, held_out_counts)) for ngram in ngrams
        )
        results.append(
            (doc_id, len(words), n_unseen, n_backed_off, round(log_score, 4))
        )
    return results
