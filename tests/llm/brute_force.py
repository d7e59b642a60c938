"""Brute-force reference implementations of the corpus operators."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import chain, combinations
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
import xxhash

from feedgate.llm.vocabularies import SPLIT_PATTERN, vocabulary_path


def table(data_dir, name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def merging_encoder(name="byte_bpe_50k.tiktoken"):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def windows(text, length):
    tokens = words(text)
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def find_duplicate_word_positions(docs, length):
    """For each (id, text) pair, yield the word positions covered by an n-gram found in a document with a lower id."""
    min_ids = {
        ngram: doc_id
        for doc_id, text in sorted(docs, key=lambda d: -d[0])
        for ngram in windows(text, length)
    }
    for doc_id, text in docs:
        starts = (
            start
            for start, ngram in enumerate(windows(text, length))
            if min_ids[ngram] < doc_id
        )
        yield {start + offset for start in starts for offset in range(length)}


@cache
def simhash(text, length=3):
    shingles = windows(lowercase_ascii(text), length) or [words(lowercase_ascii(text))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance):
    """Map each unsigned fingerprint to its cluster, linking pairs within Hamming distance ``max_distance``."""
    clusters = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(list(clusters), 2):
        if (left ^ right).bit_count() <= max_distance and right not in clusters[left]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def find_near_duplicate_components(docs, length=3, distance=3):
    """Map each document id to the smallest id in its connected component."""
    clusters = cluster_fingerprints(
        {simhash(text, length) for _, text in docs}, distance
    )
    members = defaultdict(list)
    for doc_id, text in docs:
        members[clusters[simhash(text, length)]].append(doc_id)
    return {doc_id: min(ids) for ids in members.values() for doc_id in ids}


def count_words_by_source(docs):
    """Return the word count per source from (source, text) pairs, ordered by source."""
    word_counts = Counter()
    for source, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or "")):
        word_counts[source] += len(words(text))
    return word_counts


def compute_mix_targets(sizes, weights, budget_ratio=1, max_epochs=3):
    capped = {}
    while True:
        remaining_budget = Fraction(budget_ratio) * sum(sizes.values()) - sum(
            capped.values()
        )
        total_weight = (
            sum(weight for source, weight in weights.items() if source not in capped)
            or 1
        )
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in sizes
        } | capped
        over_cap = {
            source: max_epochs * size
            for source, size in sizes.items()
            if targets[source] > max_epochs * size
        }
        if not over_cap:
            return {source: float(target) for source, target in targets.items()}
        capped |= over_cap


def lowercase_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shingle_set(text, length):
    return frozenset(
        windows(lowercase_ascii(text), length) or [tuple(words(lowercase_ascii(text)))]
    ) - {()}


def find_jaccard_pairs(docs, length, percent):
    """Return the Jaccard similarity of each (smaller id, larger id) pair that meets the ``percent`` threshold."""
    shingles = sorted((doc_id, shingle_set(text, length)) for doc_id, text in docs)
    pairs = (
        (id_a, id_b, len(a & b), len(a) + len(b))
        for (id_a, a), (id_b, b) in combinations(shingles, 2)
    )
    return {
        (id_a, id_b): n / (total - n)
        for id_a, id_b, n, total in pairs
        if n and 100 * n >= percent * (total - n)
    }


def find_jaccard_components(docs, length, percent):
    """Return (id, shingle count, smallest id in the component, smallest id with the same shingles) per document."""
    edges = find_jaccard_pairs(docs, length, percent)
    components = {doc_id: {doc_id} for doc_id, _ in docs}
    canonical_ids = {
        id_b: id_a
        for (id_a, id_b), similarity in sorted(edges.items(), reverse=True)
        if similarity == 1
    }
    for id_a, id_b in edges:
        if components[id_a] is not components[id_b]:
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_set(text, length)), min(components[n]), canonical_ids.get(n, n))
        for n, text in docs
    ]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def feature_buckets(text, buckets, max_n):
    tokens = terms(text)
    ngrams = (
        tokens[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(tokens) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]


def importance_sample(docs, target_texts, percent, min_words, buckets=10_000, max_n=3):
    """Return the id, feature count, importance weight, score and rank for each (id, text) pair."""
    features = [feature_buckets(text, buckets, max_n) for _, text in docs]
    raw = Counter(chain(*features))
    target = Counter(chain(*(feature_buckets(t, buckets, max_n) for t in target_texts)))
    raw_total = raw.total() + buckets
    target_total = target.total() + buckets
    ratios = (
        (target[bucket] + 1) * raw_total / ((raw[bucket] + 1) * target_total)
        for bucket in range(buckets)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows = []
    for (doc_id, _), doc_features in zip(docs, features):
        digest = int(
            hashlib.sha256(
                b"42" if doc_id is None else f"42:{doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[b] for b in doc_features)
        noise = -1000 * math.log(-math.log((digest + 0.5) / 2**32))
        rows.append(
            [doc_id, len(doc_features), weight, weight + math.floor(noise), None]
        )
    eligible = [
        row for row, (_, text) in zip(rows, docs) if len(terms(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return rows


def bm25_top_k(docs, queries, k, saturation=8, length_percent=75):
    corpus = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total_terms = sum(counts.total() for _, counts in corpus)
    postings = defaultdict(list)
    for doc_index, (_, counts) in enumerate(corpus):
        length_norm = (
            100
            - length_percent
            + length_percent * counts.total() * len(corpus) // total_terms
        )
        for term, frequency in counts.items():
            postings[term].append(
                (
                    doc_index,
                    10**9 * frequency // (1000 * frequency + saturation * length_norm),
                )
            )
    for query_id, text in set(queries):
        scores = Counter()
        for term in terms(text):
            idf = math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * len(postings[term]) + 1))
            )
            scores.update(
                {doc_index: idf * impact for doc_index, impact in postings[term]}
            )
        hits = sorted(
            (-score, corpus[i][0])
            for i, score in scores.items()
            if score > 0 and corpus[i][0] is not None
        )
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(hits[:k], 1)
        )


def exact_top_k(queries, candidates, k, skip_own_id=False):
    for query_id, query in queries:
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if not (skip_own_id and vec_id == query_id)
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )
