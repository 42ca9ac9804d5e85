"""Brute-force reference implementations of the corpus operators, using plain Python or public tokenizer libraries."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, combinations

import numpy as np
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shiftbook.llm.byte_bpe import read_ranks
from shiftbook.llm.encoding import get_tokenizer_path

# The pre-tokenization regex published with the BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def unpack_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@cache
def _load_reference_tokenizer(name):
    if name.endswith(".tiktoken"):
        ranks = read_ranks(get_tokenizer_path(name))
        encoding = tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_token_ids(name, text):
    """Return the token IDs of the whole text, using the reference library for the vocabulary file."""
    return _load_reference_tokenizer(name)(text or "")


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def connected_components(texts, threshold_pct):
    """Map each document ID to the smallest ID in its connected component, linking texts by Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    parents = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_root, max_root = sorted((find_root(left), find_root(right)))
            parents[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in texts}


def repeats(texts, window_size):
    """Deduplicate exact byte substrings, returning the removed spans and remaining bytes per document ID."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
            seen.add(data[i : i + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )
    return result


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def cosine(one, other):
    return math.fsum(x * y for x, y in zip(one, other)) / (
        math.hypot(*one) * math.hypot(*other)
    )


def quantised_product(one, other):
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(one, other))


def nearest_neighbours(vectors, query_ids, score_fn, k):
    """Return the top ``k`` neighbours of each query as (query ID, rank, neighbour ID, score) rows."""
    rows = []
    for query_id in sorted(set(query_ids) & set(vectors)):
        scored = [
            (-score_fn(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


def remove_repeated_word_spans(texts, window_size):
    """Remove word n-grams seen in earlier documents; return the word count, removed spans and remaining text per ID."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or "")
        ngrams = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(words))
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        seen.update(ngrams)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = (
            len(words),
            spans,
            " ".join(word for word, masked in zip(words, duplicate_mask) if not masked),
        )
    return result


def conversations(rows):
    """Group (ID, turn, role, text) rows into ordered (role, text) turns per conversation."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(record[2:] for record in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }


def trie_nodes(turns_by_id):
    """Return one row per node of the conversation prefix trie.

    Each row holds the minimum member ID, depth, parent's minimum member ID, member count, child count,
    leaf count, characters saved and a digest of the IDs of the conversations that end at the node.
    """
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id in sorted(turns_by_id):
        for depth in range(len(turns_by_id[conv_id]) + 1):
            members[turns_by_id[conv_id][:depth]].append(conv_id)
    rows = []
    for prefix in sorted(members, key=len, reverse=True):
        member_ids, child_rows = members[prefix], children[prefix]
        leaf_count = sum(row[5] for row in child_rows) or 1
        chars_saved = sum(row[6] for row in child_rows) + (len(member_ids) - 1) * len(
            prefix[-1][1] if prefix else ""
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in member_ids
            if len(turns_by_id[conv_id]) == len(prefix)
        )
        parent = members[prefix[:-1]][0] if prefix else None
        digest = sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                member_ids[0],
                len(prefix),
                parent,
                len(member_ids),
                len(child_rows),
                leaf_count,
                chars_saved,
                digest,
            )
        )
        children[prefix[:-1]].append(rows[-1])
    return sorted(rows)


@cache
def _load_sentencepiece_model():
    return SentencePieceProcessor(
        model_file=str(get_tokenizer_path("piece_bpe_32k.model"))
    )


@cache
def _load_byte_level_vocab():
    return {
        token_id: token
        for token, token_id in read_ranks(
            get_tokenizer_path("byte_bpe_50k.tiktoken")
        ).items()
    }


def _piece_bytes(token_id):
    piece = _load_sentencepiece_model().id_to_piece(token_id)
    byte_match = re.fullmatch("<0x(..)>", piece)
    return (
        bytes.fromhex(byte_match[1])
        if byte_match
        else piece.replace("\u2581", " ").encode()
    )


def aligned_groups(text):
    """Split a text at shared token boundaries and return each group's byte-level and SentencePiece token IDs."""
    if not text:
        return []
    token_ids = reference_token_ids(
        "byte_bpe_50k.json", f" {text}"
    ), _load_sentencepiece_model().encode(text)
    token_bytes = [_load_byte_level_vocab()[token] for token in token_ids[0]], [
        _piece_bytes(token) for token in token_ids[1]
    ]
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    offset_maps = [
        {offset: i for i, offset in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in token_bytes
    ]
    boundaries = sorted(offset_maps[0].keys() & offset_maps[1].keys())
    return [
        tuple(
            ids[index_at[start] : index_at[end]]
            for ids, index_at in zip(token_ids, offset_maps)
        )
        for start, end in zip(boundaries, boundaries[1:])
    ]


def compute_alignment(rows):
    """Return the alignment metrics and groups for each (ID, text) row, and the link count per token ID pair."""
    groups_by_text = {text: aligned_groups(text) for _, text in rows}
    pair_counts = Counter(
        (a[-1], b[-1]) for _, text in rows for a, b in groups_by_text[text]
    )
    max_counts = {b: count for (_, b), count in reversed(pair_counts.most_common())}

    def compute_metrics(groups):
        counts = [pair_counts[a[-1], b[-1]] for a, b in groups]
        best_links = sum(
            count == max_counts[b[-1]] for count, (_, b) in zip(counts, groups)
        )
        return (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            best_links,
            sum(counts),
            groups,
        )

    return [
        (doc_id, *compute_metrics(groups_by_text[text])) for doc_id, text in rows
    ], pair_counts


def _count_terms(text):
    return Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", "".join(map(str.lower, text or "")))
    )


def toxicity_votes(corpus, examples, texts, k=30):
    """Return each text's ``k`` nearest examples as (ID, label, cosine similarity), using weighted TF-IDF vectors.

    ``examples`` holds (ID, label, text) rows.
    """
    doc_freq = Counter(term for text in corpus for term in _count_terms(text))
    class_sizes = Counter(label for _, label, _ in examples)
    class_doc_freq = Counter(
        (term, label) for _, label, text in examples for term in _count_terms(text)
    )

    def compute_boost(term):
        term_total = class_doc_freq[term, 0] + class_doc_freq[term, 1]
        cells = [(class_doc_freq[term, label], term_total, label) for label in (0, 1)]
        cells += [
            (
                class_sizes[label] - class_doc_freq[term, label],
                len(examples) - term_total,
                label,
            )
            for label in (0, 1)
        ]
        chi_square = 2 * sum(
            n * math.log(n * len(examples) / (row_total * class_sizes[label]))
            for n, row_total, label in cells
            if n
        )
        is_toxic_term = (
            class_doc_freq[term, 1] * class_sizes[0]
            > class_doc_freq[term, 0] * class_sizes[1]
        )
        return 1 + 2 * math.log1p(max(0, chi_square - 6.63)) * is_toxic_term

    def vectorize(text):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(corpus)) / (1 + doc_freq[term])))
            * compute_boost(term)
            for term, count in _count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def find_nearest(query):
        scored = [
            (*example, sum(query.get(term, 0) * vector[term] for term in vector))
            for *example, vector in example_vectors
        ]
        return sorted(
            (vote for vote in scored if vote[2]),
            key=lambda vote: (-round(vote[2], 12), vote[0]),
        )[:k]

    example_vectors = [
        (doc_id, label, vectorize(text)) for doc_id, label, text in examples
    ]
    return [find_nearest(vectorize(text)) for text in texts]


def toxic_share(votes):
    return sum(label * similarity for _, label, similarity in votes) / (
        sum(similarity for *_, similarity in votes) or 1
    )


def languages(training_rows, texts):
    """Train on (text, language) rows and return each text's language, score and familiarity (4-gram coverage)."""

    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}]+", "".join(map(str.lower, text or "")))

    def extract_features(word, n):
        padded = f" {word} " if n > 1 else word
        return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]

    counts = defaultdict(Counter)
    for text, lang in training_rows:
        for word, count in Counter(tokenize(text) if lang else []).items():
            for n in range(5):
                for feature in extract_features(word, n):
                    counts[lang, n][feature] += count
    totals = {key: feature_counts.total() for key, feature_counts in counts.items()}
    lang_codes = sorted(
        {lang for lang, _ in counts}, key=lambda lang: (-totals[lang, 0], lang)
    )
    unseen_freq = (
        min(
            min(feature_counts.values()) / totals[key]
            for key, feature_counts in counts.items()
        )
        / 10
    )

    @cache
    def score_word(word, lang):
        for n in (0, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in extract_features(word, n)
                if any(counts[code, n][feature] for code in lang_codes)
            ]:
                frequencies = [
                    counts[lang, n][feature] / totals[lang, n] or unseen_freq
                    for feature in known_features
                ]
                return sum(
                    math.log(frequency / unseen_freq) for frequency in frequencies
                ) / len(known_features)
        return 0

    def identify_language(text):
        word_counts = Counter(tokenize(text))
        num_words = sum(
            count for word, count in word_counts.items() if regex.search(r"\p{L}", word)
        )
        if not num_words:
            return "und", 0, 0
        scores = {
            lang: sum(
                count * score_word(word, lang) for word, count in word_counts.items()
            )
            for lang in lang_codes
        }
        best_lang = max(lang_codes, key=scores.get)
        ngrams = [
            (count, ngram in counts[best_lang, 4])
            for word, count in word_counts.items()
            for ngram in extract_features(word, 4)
        ]
        coverage = (1 + sum(count * is_known for count, is_known in ngrams)) / (
            1 + sum(count for count, _ in ngrams)
        )
        return (
            best_lang,
            1
            / sum(
                math.exp((score - scores[best_lang]) / num_words**0.5)
                for score in scores.values()
            ),
            coverage,
        )

    return list(map(identify_language, texts))


def ftrl_weights(rows, labels, alpha, beta, l1, l2, epochs):
    """Return feature weights after one FTRL-Proximal update per row and epoch. Each row maps features to values."""
    z = defaultdict(float)
    n = defaultdict(float)
    rng = np.random.default_rng(0)

    def compute_weight(feature):
        thresholded_z = max(0, abs(z[feature]) - l1)
        return -math.copysign(thresholded_z, z[feature]) / (
            (beta + math.sqrt(n[feature])) / alpha + l2
        )

    for i in (i for _ in range(epochs) for i in rng.permutation(len(rows))):
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(feature) * x for feature, x in rows[i].items())
                )
            )
            - labels[i]
        )
        for feature, x in rows[i].items():
            sigma = (
                math.sqrt(n[feature] + (error * x) ** 2) - math.sqrt(n[feature])
            ) / alpha
            z[feature] += error * x - sigma * compute_weight(feature)
            n[feature] += (error * x) ** 2
    return {feature: compute_weight(feature) for feature in z}
