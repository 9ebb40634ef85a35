"""Train a word n-gram language model on a full corpus and score texts with it.

The model is a single unpruned Elias-Fano trie of all n-grams, range-partitioned into evenly sized
shards. A frequent word simply spans more shards, and only contexts at shard boundaries need totals
from neighbouring shards. Only the split points are broadcast: the distinct n-grams of the texts are
shuffled to the shards, where a task memory-maps the shard's files and looks them up.

Smoothing is interpolated absolute discounting (Ney, Essen and Kneser, 1994) over add-one unigrams.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.llm.execution import (
    map_batches,
    get_shuffle_partitions,
    store_thin,
    stored_result,
    iter_rows,
)
from gleanery.llm.mapped_files import read_mapped, write_mapped
from gleanery.llm.ngram_trie import (
    WEIGHTS,
    BoundaryContext,
    Trie,
    build_levels,
    distinct_rows,
    compute_smoothed_weights,
)
from gleanery.llm.parcels import (
    MESSAGE_SCHEMA,
    map_shard_replicas,
    map_shards,
    decode_varints,
    map_blocks,
    build_messages,
    pad_missing_shards,
    encode_varints,
    count_varints,
    map_blocks_with_responses,
)
from gleanery.llm.rows import ROW_KEY, join_features
from gleanery.llm.word_ids import (
    BOUNDARY,
    Vocabulary,
    count_words,
    decode_ids_and_counts,
    with_word_ids,
    build_word_blocks,
    decode_word_indices,
)
from gleanery.llm.words import (
    flatten_binary,
    to_binary_array,
    lengths_to_offsets,
    segment_sums,
)
from gleanery.operators.joins import union_by_name
from gleanery.sources.filesystem import Folder
from gleanery.sources.scratch import create_scratch_folder, scratch_scope

# Target number of entries merged per shard, where an entry is one n-gram from one block.
ENTRIES_PER_SHARD = 1 << 20
# Caps the broadcast split points, which take 8 bytes per word. Past this limit, shards get larger.
MAX_SHARDS = 1 << 21

_METADATA_FILE = "model.json"
_SAMPLES_PER_SHARD = 200
_NGRAMS_PER_LOOKUP = 1 << 15
_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_SCORE_SCHEMA = "id_hash long, text_hash long, n_tokens long, n_known long, base_score double, score double"
_BOUNDARY_SCHEMA = (
    "shard int, context array<long>, node long, total long, n_followers long,"
    " first_follower long, last_follower long"
)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored in a folder, trained on `n_tokens` tokens from `n_texts` texts."""

    vocabulary: Vocabulary
    order: int
    n_texts: int
    n_tokens: int

    @property
    def folder(self) -> str:
        """Path of the folder containing the model files."""
        return self.vocabulary.folder

    def unigram_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities over the distinct tokens plus an unknown token."""
        n_distinct = self.vocabulary.n_words + (self.n_texts > 0)
        return (counts + 1) / (self.n_tokens + n_distinct + 1)


def fit_ngram_model(
    docs: DataFrame, folder: str | None = None, order: int = 3, discount: float = 0.75
) -> NgramModel:
    """Train on the full `text` of every row, including duplicates, and write the model to a folder.

    Each text is tokenized into words, with A-Z lowercased, followed by an end-of-text token. A null
    or empty text has only that token. An empty DataFrame yields a model with an empty vocabulary.

    The folder must be new or empty, and on a file system that PyArrow can access from every
    executor. If it is omitted, the model only lasts for the lifetime of the application. Shard
    split points come from a sample of the n-grams; the sampling does not affect any probability.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 2, and the discount between 0 and 1"
        )
    spark = docs.sparkSession
    model_dir = Folder(spark, folder or create_scratch_folder(spark, "ngrams")).create()
    if model_dir.names():
        raise FileExistsError(f"{model_dir.path} is not empty")
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            word_blocks = build_word_blocks(docs)
            vocabulary = count_words(word_blocks, model_dir.path)
            blocks = retain(with_word_ids(word_blocks, vocabulary))
        totals = (F.zeroifnull(F.sum(size)) for size in (F.size("id_hash"), "n_tokens"))
        model = NgramModel(vocabulary, order, *blocks.agg(*totals).first())
        _write_split_points(blocks, model)
        _write_shards(blocks, model, discount)
    model_dir.publish_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model from a folder written by a completed `fit_ngram_model` run."""
    model_dir = Folder(spark, folder)
    if _METADATA_FILE not in model_dir.names():
        raise FileNotFoundError(f"{model_dir.path} holds no finished model")
    metadata = json.loads(model_dir.read_text(_METADATA_FILE))
    vocabulary = Vocabulary(**{**metadata.pop("vocabulary"), "folder": model_dir.path})
    return NgramModel(vocabulary, **metadata)


def score_texts(docs: DataFrame, model: NgramModel, waves: int = 2) -> DataFrame:
    """Add each text's log10 probability as `score`, and its unigram baseline as `base_score`.

    Also add `n_tokens` and `n_known`, the number of in-vocabulary tokens. A null or empty text has
    only the end-of-text token, and identical texts get identical scores. The quantisation error in
    a token's log10 probability is at most half of `WEIGHT_STEP` per context word.

    Texts are scored in `waves` sequential batches, freeing each batch's intermediate data before
    the next starts, so more waves use less disk space.
    """
    if waves < 1:
        raise ValueError("the texts need a wave at least")
    scores = _scores(docs, model, waves)
    return join_features(
        docs, scores, lambda row: {name: row[name] for name in _SCORE_COLUMNS}
    )


@stored_result
def _scores(docs: DataFrame, model: NgramModel, waves: int) -> DataFrame:
    get_split_points, n_shards = _broadcast_split_points(docs.sparkSession, model)
    build_requests = partial(
        _build_ngram_messages, model.order, get_split_points, False
    )

    def score_wave(wave: int) -> DataFrame:
        wave_docs = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), waves) == wave)
        with scratch_scope(docs.sparkSession) as retain:
            with scratch_scope(docs.sparkSession) as retain_for_wave:
                blocks = retain_for_wave(
                    with_word_ids(build_word_blocks(wave_docs), model.vocabulary)
                )
            requests = map_blocks(blocks, build_requests, MESSAGE_SCHEMA)
            responses = map_shard_replicas(
                requests, n_shards, partial(_lookup_ngrams, model)
            )
            return retain(
                map_blocks_with_responses(
                    blocks, responses, partial(_score_block, model), _SCORE_SCHEMA
                )
            )

    return union_by_name(*map(score_wave, range(waves))).dropDuplicates(ROW_KEY)


def _write_split_points(blocks: DataFrame, model: NgramModel) -> None:
    """Write the split points: the first n-gram of every shard except the first."""
    target_shards = max(
        get_shuffle_partitions(blocks), math.ceil(model.n_tokens / ENTRIES_PER_SHARD)
    )
    n_shards = min(target_shards, MAX_SHARDS)
    sample_fraction = min(1.0, _SAMPLES_PER_SHARD * n_shards / max(model.n_tokens, 1))

    def sample_ngrams(block: dict) -> list:
        ids, ngrams = _extract_ngrams(block, model.order)
        is_sampled = (
            np.random.default_rng(block["block"]).random(ngrams.shape[1])
            < sample_fraction
        )
        return list(ids[ngrams[:, is_sampled]])

    word_cols = [f"word_{position}" for position in range(model.order)]
    sampled = map_blocks(
        blocks, sample_ngrams, ", ".join(f"{col_name} long" for col_name in word_cols)
    )
    lower_bounds = (
        store_thin(sampled.distinct())
        .repartitionByRange(n_shards, *word_cols)
        .groupBy(F.spark_partition_id())
        .agg(F.min(F.struct(*word_cols)).alias("first"))
        .select("first.*")
        .toArrow()
        .sort_by([(col_name, "ascending") for col_name in word_cols])
    )
    write_mapped(
        _model_file_path(model, "cuts"), lower_bounds.slice(min(1, len(lower_bounds)))
    )


def _broadcast_split_points(
    spark: SparkSession, model: NgramModel
) -> tuple[Callable[[], np.ndarray], int]:
    columns = [
        column.to_numpy()
        for column in read_mapped(_model_file_path(model, "cuts")).columns
    ]
    broadcast = spark.sparkContext.broadcast(_to_sort_keys(np.array(columns)))
    return lambda: broadcast.value, len(columns[0]) + 1


def _write_shards(blocks: DataFrame, model: NgramModel, discount: float) -> None:
    get_split_points, n_shards = _broadcast_split_points(blocks.sparkSession, model)
    ngram_counts = map_blocks(
        blocks,
        partial(_build_ngram_messages, model.order, get_split_points, True),
        MESSAGE_SCHEMA,
    )
    ngram_counts = pad_missing_shards(ngram_counts, n_shards)
    boundary_contexts = map_shards(
        ngram_counts, n_shards, partial(_write_levels, model), _BOUNDARY_SCHEMA
    )

    # A context has one row per shard it spans. A follower may also span shards, so count it once.
    context_window = Window.partitionBy("context")
    is_continuation = F.lag("last_follower").over(
        context_window.orderBy("shard")
    ) == F.col("first_follower")
    n_followers = F.sum("n_followers").over(context_window) - F.count_if(
        "goes_on"
    ).over(context_window)
    contexts_by_shard = (
        store_thin(boundary_contexts)
        .withColumn("goes_on", is_continuation)
        .withColumns(
            {"total": F.sum("total").over(context_window), "n_followers": n_followers}
        )
        .groupBy("shard")
        .agg(F.collect_list(F.struct(*BoundaryContext._fields)).alias("edges"))
    )
    shards = (
        blocks.sparkSession.range(n_shards)
        .toDF("shard")
        .join(contexts_by_shard, "shard", "left")
    )
    partitioned = shards.repartitionById(
        get_shuffle_partitions(blocks), F.col("shard").cast("int")
    )
    map_batches(
        partitioned, partial(_write_weights, model, discount), "shard long"
    ).count()


def _extract_ngrams(block: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct ids and one n-gram per token, as indices into those ids.

    Each n-gram starts one position before its token, so the token is its second word. N-grams that
    run past the end of a text are padded with `BOUNDARY`.
    """
    ids, ranks = np.unique(
        np.append(decode_ids_and_counts(block)[0], BOUNDARY), return_inverse=True
    )
    text_ends = np.cumsum(decode_varints(block["lengths"]))
    tokens = np.insert(ranks[decode_word_indices(block)], text_ends, BOUNDARY)
    ngrams = [np.roll(tokens, 1), tokens]
    while len(ngrams) < order:
        ngrams.append(
            np.where(ngrams[-1] == BOUNDARY, BOUNDARY, np.roll(ngrams[-1], -1))
        )
    return ids, np.array(ngrams)


def _to_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode each n-gram as a byte string that preserves the sort order of its ids."""
    return np.ascontiguousarray(ngrams.T, ">u8").view(f"S{8 * len(ngrams)}").ravel()


def _build_ngram_messages(
    order: int, cuts: Callable[[], np.ndarray], counted: bool, block: dict
) -> list:
    ids, ngrams = _extract_ngrams(block, order)
    distinct_indices, ranks = distinct_rows(ngrams)
    ngrams = ids[ngrams.take(distinct_indices, axis=1)]
    shard_offsets = np.concatenate(
        [[0], _to_sort_keys(ngrams).searchsorted(cuts()), [len(distinct_indices)]]
    )
    fields = np.vstack([ngrams, np.bincount(ranks)]) if counted else ngrams
    data, offsets = encode_varints(fields.T.ravel())
    return build_messages(
        block["block"], shard_offsets, (data, offsets[:: len(fields)])
    )


def _write_levels(
    model: NgramModel, shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    chunks = []
    for batch in batches:
        chunks.append(
            decode_varints(flatten_binary(batch["payload"])[0])
            .reshape(-1, model.order + 1)
            .T
        )
        if sum(chunk.shape[1] for chunk in chunks[1:]) > max(
            2 * ENTRIES_PER_SHARD, chunks[0].shape[1]
        ):
            chunks = [_merge_ngram_counts(chunks)]
    ngram_counts = _merge_ngram_counts(chunks)
    levels, boundary_contexts = build_levels(ngram_counts[:-1], ngram_counts[-1])
    write_mapped(_model_file_path(model, f"levels-{shard}"), levels)
    if boundary_contexts:
        yield [[shard] * len(boundary_contexts), *zip(*boundary_contexts)]


def _merge_ngram_counts(chunks: list[np.ndarray]) -> np.ndarray:
    """Return the sorted distinct n-grams, with their summed counts as the last field."""
    ngram_counts = np.ascontiguousarray(np.hstack(chunks))
    distinct_indices, ranks = distinct_rows(ngram_counts[:-1])
    merged = ngram_counts.take(distinct_indices, axis=1)
    merged[-1] = np.bincount(ranks, ngram_counts[-1])
    return merged


def _write_weights(
    model: NgramModel, discount: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for shard, boundary_rows in iter_rows(batches):
        levels = read_mapped(_model_file_path(model, f"levels-{shard}"))
        boundary_contexts = [BoundaryContext(**row) for row in boundary_rows or ()]
        weights = compute_smoothed_weights(levels, boundary_contexts, discount)
        write_mapped(_model_file_path(model, f"weights-{shard}"), weights)
        yield (shard,)


def _lookup_ngrams(
    model: NgramModel, shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    trie = Trie(
        *(
            read_mapped(_model_file_path(model, f"{prefix}-{shard}"))
            for prefix in ("levels", "weights")
        )
    )
    for batch in batches:
        data, sizes = flatten_binary(batch["payload"])
        ngrams = decode_varints(data).reshape(-1, model.order)
        chunks = np.array_split(ngrams, math.ceil(len(ngrams) / _NGRAMS_PER_LOOKUP))
        codes = np.concatenate([trie.weight_codes(chunk.T) for chunk in chunks])
        offsets = lengths_to_offsets(count_varints(data, sizes)) // model.order
        yield batch["shard"], batch["block"], to_binary_array(
            codes.ravel(), offsets * codes[0].size
        )


def _score_block(model: NgramModel, block: dict, answers: np.ndarray) -> list:
    lengths = decode_varints(block["lengths"])
    text_starts = lengths_to_offsets(lengths + 1)[:-1]
    counts = decode_ids_and_counts(block)[1][decode_word_indices(block)]
    counts = np.insert(counts, np.cumsum(lengths), model.n_texts)
    _, ranks = distinct_rows(_extract_ngrams(block, model.order)[1])
    codes = answers.reshape(-1, model.order - 1, 2).take(ranks, axis=0)
    positions = np.arange(len(counts)) - np.repeat(text_starts, lengths + 1)

    probs = unigram_probs = model.unigram_probabilities(counts)
    for lag in range(model.order - 1):
        # The n-gram starting `lag` positions earlier gives this token `lag + 1` words of context.
        discounted_probs, backoff = (
            WEIGHTS.take(np.roll(codes[:, lag, field], lag)) for field in (0, 1)
        )
        probs = np.where(positions >= lag, discounted_probs + backoff * probs, probs)
    scores = (
        np.add.reduceat(np.log10(values), text_starts)
        for values in (unigram_probs, probs)
    )
    n_known = segment_sums(counts > 0, lengths + 1)
    return [block["id_hash"], block["text_hash"], lengths + 1, n_known, *scores]


def _model_file_path(model: NgramModel, name: str) -> str:
    return f"{model.folder}/{name}.arrow"
