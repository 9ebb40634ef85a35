"""Brute-force, in-memory reference implementations of the operators."""

from __future__ import annotations

import re
from base64 import b64decode
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import cache
from hashlib import sha256
from itertools import accumulate, combinations, groupby
from math import log10
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

from gleanery.llm.bpe import SPLIT_PATTERN
from gleanery.llm.credentials import DETECTORS, PLACEHOLDER_PATTERN
from gleanery.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from gleanery.llm.vocabularies import vocabulary_path


def sha256_hex(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def word_ngrams(words: Sequence[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def shingle_set(words: Sequence[str], length: int) -> set[tuple]:
    return set(word_ngrams(words, min(length, len(words)))) if words else set()


@cache
def byte_encoding(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def connected_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return (minimum id in the component, degree) per row, by comparing all pairs of rows."""
    components = [{row} for row in range(len(ids))]
    degrees = Counter()
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(a, b):
            degrees.update((a, b))
            if components[a] is not components[b]:
                components[a] |= components[b]
                for row in components[a]:
                    components[row] = components[a]
    min_ids = [
        min((ids[row] for row in rows if ids[row] is not None), default=None)
        for rows in components
    ]
    return [(min_ids[row], degrees[row]) for row in range(len(ids))]


def find_near_duplicates(
    rows: Sequence[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Return (id, shingle count, component id, degree) per row, linking rows by Jaccard similarity."""
    shingles = [
        shingle_set(split_on_whitespace(lower(text)), shingle_size) for _, text in rows
    ]
    min_jaccard = Fraction(threshold)

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingles[a] & shingles[b])
        return (
            overlap > 0
            and Fraction(overlap, len(shingles[a]) + len(shingles[b]) - overlap)
            >= min_jaccard
        )

    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, len(doc_shingles), *component)
        for doc_id, doc_shingles, component in zip(
            ids, shingles, connected_components(ids, is_similar)
        )
    ]


def find_contamination(
    rows: Sequence[tuple], items: Sequence[tuple], ngram_size: int
) -> list[tuple]:
    """Return (id, word count, matched word count, sorted benchmark item ids) per row."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in shingle_set(split_normalized_words(text), ngram_size):
            items_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, text in rows:
        words = split_normalized_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, items_by_ngram)):
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in items_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= items_by_ngram[ngram]
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(item_ids - {None}))
        )
    return results


def without_repeats(rows: Sequence[tuple], ngram_size: int) -> list[tuple]:
    """Remove repeated n-grams and return (id, word count, removed word count, kept words) per row."""
    counts = Counter(
        ngram
        for _, text in rows
        for ngram in word_ngrams(split_on_whitespace(text), ngram_size)
    )
    results = []
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, ngram_size))
            if counts[ngram] > 1
        ]
        removed_positions = {
            position
            for start in starts
            for position in range(start, start + ngram_size)
        }
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), kept_words))
    return results


def without_boilerplate(rows: Sequence[tuple], min_sites: int) -> list[tuple]:
    """Return (id, cleaned text, removed line count) for each (id, text, site) row."""
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.encode().strip() and site is not None:
                sites_by_line[line.encode().strip()].add(site)
    results = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(sites_by_line[line.encode().strip()]) < min_sites
        ]
        results.append(
            (
                doc_id,
                None if text is None else "\n".join(kept_lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def find_credentials(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each secret assignment, access key id and long hex string."""
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    assignment_pattern += "([A-Za-z0-9+/_.=-]+)"
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def classify_credentials(rows: Sequence[tuple]) -> list[tuple]:
    """Return (id, findings) for each (id, text, owner) row.

    Each finding is (kind, start, end, verdict, owner count, document count).
    """

    def find_candidates(text: str | None) -> list[tuple]:
        candidates = [
            (match.start(), match.end(), detector, match[detector.value_group])
            for detector in DETECTORS
            for match in re.finditer(detector.pattern, text or "", re.ASCII)
            if len(match[detector.value_group]) >= detector.min_length
        ]
        return sorted(candidates, key=lambda candidate: candidate[0])

    docs_by_value = defaultdict(set)
    for doc_id, text, owner in rows:
        for *_, value in find_candidates(text):
            docs_by_value[value].add((owner, doc_id))
    results = []
    for doc_id, text, _ in rows:
        findings = []
        for start, end, detector, value in find_candidates(text):
            n_owners = len({owner for owner, _ in docs_by_value[value]})
            verdict = "shared" if n_owners > 1 else "live"
            if n_owners >= 5:
                verdict = "example"
            elif len(set(value)) < 7 or re.search(PLACEHOLDER_PATTERN, value):
                verdict = "weak"
            if detector.certain or verdict in ("live", "shared"):
                findings.append(
                    (
                        detector.kind,
                        start,
                        end,
                        verdict,
                        n_owners,
                        len(docs_by_value[value]),
                    )
                )
        results.append((doc_id, findings))
    return results


def periodic_runs(
    words: Sequence, min_length: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return (start, length, minimal period) for each periodic run, sorted by start, then period."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            length = len(list(group)) + period
            if is_match and length >= max(min_length, min_repeats * period):
                run = words[start : start + length]
                if all(run[:-shift] != run[shift:] for shift in range(1, period)):
                    runs.append((start, length, period))
            start += length - period
    return sorted(runs, key=lambda run: (run[0], run[2]))


def summarize_periodic_runs(text: str | None) -> tuple:
    """Summarize the periodic runs in a text.

    Return the run count, the run with the highest exponent (length / period), that exponent in
    thousandths, digests of the runs and of the cleaned text, and the number of words dropped.
    """
    words = split_on_whitespace(text)
    runs = periodic_runs(words)
    dropped_positions = {
        start + n for start, length, period in runs for n in range(period, length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        sha256_hex(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        sha256_hex(
            " ".join(
                word
                for position, word in enumerate(words)
                if position not in dropped_positions
            )
        ),
        len(dropped_positions),
    )


@cache
def tokenizer(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(name))
    hf_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def tokenize_with_bytes(name: str, text: str) -> list[tuple[int, bytes]]:
    """Tokenize the text with a leading space and return (id, bytes) for each token."""
    if name.endswith(".model"):
        pieces = [
            (token_id, tokenizer(name).id_to_piece(token_id))
            for token_id in tokenizer(name).encode(text)
        ]
        return [
            (
                (token_id, bytes([int(piece[1:-1], 16)]))
                if re.fullmatch("<0x..>", piece)
                else (token_id, piece.replace("\u2581", " ").encode())
            )
            for token_id, piece in pieces
        ]
    encoding = byte_encoding(vocabulary_path(name.replace(".json", ".tiktoken")))
    ids = tokenizer(name).encode(f" {text}", add_special_tokens=False).ids
    return [
        (token_id, encoding.decode_single_token_bytes(token_id)) for token_id in ids
    ]


def compute_alignments(rows: Sequence[tuple]) -> list[tuple]:
    """Align the byte-level BPE and SentencePiece tokenizations of each row.

    Return the id, both token counts, the group count, the link count, the number of links that are
    the most frequent for their BPE token, the sum of the links' document frequencies, and the
    serialized groups.
    """
    alignments = []
    for doc_id, text in rows:
        tokenizations = [
            tokenize_with_bytes(name, text or "")
            for name in (BYTE_TOKENIZER, PIECE_MODEL)
        ]
        decoded_texts = {
            b"".join(token_bytes for _, token_bytes in tokens)
            for tokens in tokenizations
        }
        if not text or decoded_texts != {f" {text}".encode()}:
            tokenizations = [[], []]
        tokens_by_byte = [
            [
                (position, token_id)
                for position, (token_id, token_bytes) in enumerate(tokens)
                for _ in token_bytes
            ]
            for tokens in tokenizations
        ]
        links = [(a, b) for (_, a), (_, b) in set(zip(*tokens_by_byte))]
        end_offsets = [
            list(accumulate(len(token_bytes) for _, token_bytes in tokens))
            for tokens in tokenizations
        ]
        groups = {
            end: ([], []) for end in sorted(set(end_offsets[0]) & set(end_offsets[1]))
        }
        for side in (0, 1):
            pending_ids = []
            for (token_id, _), end in zip(tokenizations[side], end_offsets[side]):
                pending_ids.append(str(token_id))
                if end in groups:
                    groups[end][side].extend(pending_ids)
                    pending_ids = []
        serialized = ";".join(
            "|".join(map(",".join, group)) for group in groups.values()
        )
        alignments.append(
            (
                (doc_id, *map(len, tokenizations), len(groups), len(links)),
                links,
                serialized,
            )
        )

    counts = Counter(link for _, links, _ in alignments for link in set(links))
    max_counts = {a: count for (a, _), count in reversed(counts.most_common())}
    return [
        (
            *stats,
            sum(counts[a, b] == max_counts[a] for a, b in doc_links),
            sum(map(counts.get, doc_links)),
            text,
        )
        for stats, doc_links, text in alignments
    ]


def compute_ngram_scores(
    training_rows: Sequence[tuple],
    rows: Sequence[tuple],
    order: int,
    step: float | None = None,
) -> list[tuple]:
    """Return (id, token count, in-vocabulary count, unigram score, n-gram score) per row.

    Scores are log10 probabilities. If given, `step` is the quantization step for the log10 weights.
    """

    def tokens_with_contexts(text: str | None) -> list[tuple]:
        tokens = ["<text start>", *split_on_whitespace(lower(text)), "<text end>"]
        return [
            (
                tokens[i],
                [tuple(tokens[i - n : i]) for n in range(min(order - 1, i) + 1)],
            )
            for i in range(1, len(tokens))
        ]

    def quantize(weight: float) -> float:
        return 10 ** (round(log10(weight) / step) * step) if step and weight else weight

    ngram_counts = defaultdict(Counter)
    context_counts = Counter()
    for _, text in training_rows:
        for token, contexts in tokens_with_contexts(text):
            context_counts.update(contexts)
            for context in contexts:
                ngram_counts[context][token] += 1
    results = []
    for doc_id, text in rows:
        n_known = unigram_score = score = 0
        for token, contexts in tokens_with_contexts(text):
            probability = (ngram_counts[()][token] + 1) / (
                context_counts[()] + len(ngram_counts[()]) + 1
            )
            n_known += token in ngram_counts[()]
            unigram_score += log10(probability)
            for context in filter(context_counts.get, contexts[1:]):
                discounted_prob = (
                    max(ngram_counts[context][token] - 0.75, 0)
                    / context_counts[context]
                )
                backoff = 0.75 * len(ngram_counts[context]) / context_counts[context]
                probability = (
                    quantize(discounted_prob) + quantize(backoff) * probability
                )
            score += log10(probability)
        results.append(
            (doc_id, len(tokens_with_contexts(text)), n_known, unigram_score, score)
        )
    return results
