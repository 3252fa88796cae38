"""Score documents by perplexity under a Kneser-Ney trigram model trained on trusted text.

N-gram counts cover all trusted text and stay distributed. They are sharded by the word preceding
the predicted word, since every count a probability needs, apart from unigrams, shares that word.
Document trigrams are routed to those shards, which return summed log probabilities. Words are
identified by a 63-bit hash. Only two bounded structures are collected and broadcast: a vocabulary
that maps frequent words to compact ids, and a Bloom filter of the remaining trusted words.

A word found in neither is unseen. All unseen words share one compact id, and the word after one is
scored without a shard lookup. Bloom filter false positives only cost extra space.

Every other word uses its hash as its id, and its unigram count is stored in the shards whose
bigrams contain it. A context never seen with the word only scales its unigram probability, so the
context's shard returns the backoff weight. The word's own shard, which the next trigram queries
anyway, adds the unigram term.

To limit skew, a frequent word is salted across several shards by the word before it, each with a
copy of its bigrams. Heavily queried shards are also replicated.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    sizes_to_offsets,
    pack_block,
    concat_ranges,
    iter_rows,
    runs,
    chunk_texts,
    unpack_block,
)
from reelmart.llm.kneser_ney import (
    NUM_VOCAB_IDS,
    NgramTable,
    UnigramModel,
    discounts,
    get_hashed_ids,
    lookup_indices,
    restore_ids,
    compact_ids,
    ngram_sort_keys,
    merge_ngram_counts,
)
from reelmart.llm.rows import coalesce_id, text_or_empty, sanitise_utf8
from reelmart.llm.sampling import take_smallest
from reelmart.operators.joins import lookup_join
from reelmart.runtime import freeing_shuffles, materialize, release

# Ids for a document boundary, a word known to be unseen, and the first vocabulary word.
_EDGE, _UNKNOWN, _FIRST_WORD = 0, 1, 2

MAX_VOCAB_WORDS = NUM_VOCAB_IDS - _FIRST_WORD
SHARD_WORDS = 2_000_000
TASK_BYTES = 1 << 28
NUM_WAVES = 3
THRESHOLD_QUANTILE = 0.9

# Sentence punctuation to strip from both ends of each word.
_PUNCTUATION = ".,;:?\"'()[]«»“”‘’"
_MIN_SHARDS = 8
_CHUNK_BYTES = 1 << 22
# Log probabilities are summed in fixed point (millionths), so summation order does not matter.
_UNITS_PER_NAT = 1_000_000
_LEVELS_PER_NAT = 1_000
_BLOCK_SCHEMA = "shard int, block binary"
_WORDS, _BIGRAMS, _TRIGRAMS, _ROSTER, _QUESTIONS = range(5)
# Matches the seed of Spark's xxhash64.
_HASH_SEED = 42
_MAX_BLOOM_CELLS = 1 << 20


@dataclass(frozen=True)
class _Lexicon:
    """Sorted vocabulary hashes and their ids, a Bloom filter of other words, and shard layout."""

    listed: Broadcast[tuple[np.ndarray, np.ndarray]]
    sieve: Broadcast[np.ndarray]
    spread_offsets: Broadcast[np.ndarray]
    shards: int
    unlisted_words: int

    @property
    def spreads(self) -> np.ndarray:
        """The number of shards for each vocabulary id."""
        return np.diff(self.spread_offsets.value)

    def spreads_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of shards for each id. Words outside the vocabulary have one."""
        return np.where(ids < NUM_VOCAB_IDS, self.spreads.take(ids, mode="clip"), 1)

    def first_shards(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's first shard. Frequent words get consecutive ranges to balance load."""
        offsets = self.spread_offsets.value.take(ids, mode="clip")
        return np.where(ids < NUM_VOCAB_IDS, offsets, ids) % self.shards

    def ids_of(self, words: pa.Array) -> np.ndarray:
        """Map words to ids, using a hash only for non-vocabulary words passing the Bloom filter."""
        encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded, repeat(_HASH_SEED)), np.uint64
        )
        hashes = np.maximum((digests >> 1).astype(np.int64), NUM_VOCAB_IDS)
        hashes, inverse = np.unique(hashes, return_inverse=True)
        (vocab_hashes, vocab_ids), bloom_filter = self.listed.value, self.sieve.value
        ids = vocab_ids[lookup_indices(vocab_hashes, hashes)]
        bits = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)
        maybe_seen = bloom_filter[(hashes >> 12) % len(bloom_filter)] & bits == bits
        return np.where(maybe_seen & (ids == _UNKNOWN), hashes, ids)[inverse]

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and trigram for each word and each end-of-text marker."""
        text_indices, codes, dictionary = _tokenize(texts)
        ids = self.ids_of(dictionary)
        sizes = np.bincount(text_indices, minlength=len(texts))
        padded = np.full(len(text_indices) + 2 * len(texts) + 1, _EDGE, np.int64)
        starts = sizes_to_offsets(sizes + 2)[:-1] + 2
        padded[concat_ranges(starts, sizes)] = ids[codes]
        indices = concat_ranges(starts, sizes + 1)
        text_indices = np.repeat(np.arange(len(texts)), sizes + 1)
        return text_indices, np.stack(
            [padded[indices - 1], padded[indices - 2], padded[indices]]
        )

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard for each trigram's context, or any shard with its bigrams if unseen."""
        prev_ids, prev2_ids, _ = trigrams
        prev2_ids = np.where(
            prev2_ids == _UNKNOWN, np.arange(len(prev2_ids)), prev2_ids
        )
        return (
            self.first_shards(prev_ids) + prev2_ids % self.spreads_of(prev_ids)
        ) % self.shards


@dataclass(frozen=True)
class LanguageModel:
    """Sharded trigram counts, bigram and unigram continuation counts, and global statistics."""

    lexicon: _Lexicon
    trigrams: DataFrame
    bigrams: DataFrame
    hashed_words: DataFrame
    trigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    unigrams: UnigramModel
    listed_probabilities: Broadcast[np.ndarray]
    shard_shares: np.ndarray


def train_language_model(
    trusted_docs: DataFrame,
    vocab_size: int = MAX_VOCAB_WORDS,
    shard_words: int = SHARD_WORDS,
) -> LanguageModel:
    """Train on the ``text`` of every trusted row, using shards of about ``shard_words`` words.

    Text is split on ASCII whitespace, lowercased and stripped of sentence punctuation. Every
    distinct word is counted separately, so ``vocab_size`` affects only the cost, not the model.
    Null text is treated as empty and rows are not deduplicated. With no training text, all
    documents get the same score.
    """
    with freeing_shuffles(trusted_docs.sparkSession):
        texts = materialize(trusted_docs.select(sanitise_utf8().alias("text")))
        lexicon = _build_lexicon(texts, min(vocab_size, MAX_VOCAB_WORDS), shard_words)
        trigrams = _merge_shard_counts(_count_trigrams(texts, lexicon), lexicon.shards)
        release(texts)
        bigrams = _merge_shard_counts(
            _count_continuations(trigrams, lexicon), lexicon.shards
        )
        hashed_words, hashed_histogram, hashed_total = _count_hashed_words(
            bigrams, lexicon
        )
    stats = _collect_count_stats(trigrams, bigrams, lexicon)

    counts = stats["word"]
    histogram = np.bincount(np.minimum(counts, 5), minlength=6)
    unigrams = UnigramModel(
        histogram + hashed_histogram, int(counts.sum()) + hashed_total
    )
    return LanguageModel(
        lexicon,
        trigrams,
        bigrams,
        hashed_words,
        discounts(stats["trigram_count"][1:5]),
        discounts(stats["bigram_count"][1:5]),
        unigrams,
        trusted_docs.sparkSession.sparkContext.broadcast(
            unigrams.probabilities(counts)
        ),
        (stats["shard"] + 1) / (stats["shard"] + 1).sum(),
    )


def compute_perplexities(
    documents: DataFrame,
    model: LanguageModel,
    task_bytes: int = TASK_BYTES,
    num_waves: int = NUM_WAVES,
) -> DataFrame:
    """Return each ``doc_id`` with its ``lang``, number of ``words`` and ``perplexity``.

    The end of a document is predicted like a word. Perplexity is null for text that is null, empty
    or has no words. Rows with the same id, including null, are scored together under their minimum
    ``lang``.

    A text's trigrams take about as much space as its compressed file. To keep disk usage below
    that, documents are scored in ``num_waves`` passes, with ``task_bytes`` of text per task.
    """
    total_bytes = (
        documents.select(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    )
    replica_counts = (
        total_bytes / num_waves * model.shard_shares // task_bytes
    ).astype(np.int64) + 1
    tables = {
        _WORDS: model.hashed_words,
        _BIGRAMS: model.bigrams,
        _TRIGRAMS: model.trigrams,
    }
    counts = reduce(
        DataFrame.union,
        (
            _replicate_shards(table, replica_counts).withColumn("kind", F.lit(kind))
            for kind, table in tables.items()
        ),
    )
    texts = documents.select(coalesce_id().alias("key"), sanitise_utf8().alias("text"))

    def score_wave(wave: int) -> DataFrame:
        wave_texts = texts.filter(F.pmod(F.xxhash64("key"), F.lit(num_waves)) == wave)
        blocks = _build_lookup_requests(wave_texts, model, replica_counts).unionByName(
            counts, allowMissingColumns=True
        )
        blocks = blocks.repartitionById(int(replica_counts.sum()), "shard")
        responses = _score_lookup_requests(
            blocks.sortWithinPartitions("shard", "kind"), model
        )
        with freeing_shuffles(documents.sparkSession):
            return materialize(
                _aggregate_document_scores(responses)
                .groupBy("key")
                .sum("surprise", "events")
            )

    scores = reduce(DataFrame.union, map(score_wave, range(num_waves)))
    keyed_docs = documents.select(coalesce_id().alias("key"), "doc_id", "lang")
    doc_metadata = keyed_docs.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("lang").alias("lang"),
        F.count("*").alias("ends"),
    )
    num_words = F.col("events") - F.col("ends")
    perplexity = F.when(
        num_words > 0, F.exp(F.col("surprise") / F.col("events") / _UNITS_PER_NAT)
    )
    return doc_metadata.join(scores.toDF("key", "surprise", "events"), "key").select(
        "doc_id", "lang", num_words.alias("words"), perplexity.alias("perplexity")
    )


def apply_perplexity_threshold(
    documents: DataFrame, model: LanguageModel, quantile: float = THRESHOLD_QUANTILE
) -> DataFrame:
    """Run :func:`compute_perplexities` and add a per-language ``threshold`` and a ``kept`` flag.

    The threshold is the ``quantile`` of the language's perplexities, rounded up by at most 0.1% so
    it can be computed from a histogram. Documents at the threshold are kept. A null language forms
    its own group, and documents with null perplexity are not kept.
    """
    scored = materialize(compute_perplexities(documents, model))
    scored = scored.withColumn("level", F.ceil(F.log("perplexity") * _LEVELS_PER_NAT))
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("level")) / F.sum("count").over(
        lang_window
    )
    thresholds = (
        scored.filter(F.col("level").isNotNull())
        .groupBy("lang", "level")
        .count()
        .withColumn("share", cdf)
        .filter(F.col("share") >= quantile)
        .groupBy("lang")
        .agg(F.min("level").alias("limit"))
    )
    return lookup_join(scored, thresholds, "lang").select(
        "doc_id",
        "lang",
        "words",
        "perplexity",
        F.exp(F.col("limit") / _LEVELS_PER_NAT).alias("threshold"),
        F.coalesce(F.col("level") <= F.col("limit"), F.lit(False)).alias("kept"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's text index and dictionary code, and the dictionary (not deduplicated)."""
    # Arrow's default pool would retain memory that the worker's next task needs for a shard.
    pool = pa.system_memory_pool()
    tokens = pc.ascii_split_whitespace(texts, memory_pool=pool)
    encoded = pc.dictionary_encode(tokens.flatten(), memory_pool=pool)
    dictionary = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(dictionary).to_numpy() > 0)[codes]
    text_indices = pc.list_parent_indices(tokens, memory_pool=pool).to_numpy()
    return text_indices[is_word], codes[is_word], dictionary


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[chunk] for chunk in chunk_texts(batch["text"], _CHUNK_BYTES))


def _build_lexicon(texts: DataFrame, vocab_size: int, shard_words: int) -> _Lexicon:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            _, codes, dictionary = _tokenize(chunk["text"])
            freqs = np.bincount(codes, minlength=len(dictionary))
            yield pa.record_batch({"word": dictionary, "uses": freqs}).filter(freqs > 0)

    partial_counts = texts.mapInArrow(count_words, "word string, uses long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    num_distinct, total_words = counts.select(
        F.count("*"), F.coalesce(F.sum("uses"), F.lit(0))
    ).first()
    word_hash = F.greatest(
        F.shiftrightunsigned(F.xxhash64("word"), 1), F.lit(NUM_VOCAB_IDS)
    )
    frequent_words = take_smallest(
        counts, vocab_size, 1 / F.col("uses"), "word"
    ).select(word_hash, "uses")
    hashes, freqs = (column.to_numpy() for column in frequent_words.toArrow().columns)
    num_hashed = num_distinct - len(hashes)
    rare_words = counts.filter(F.col("uses") <= int(freqs.min(initial=total_words)))
    bloom_filter = (
        _build_bloom_filter(rare_words.select(word_hash), num_distinct)
        if num_hashed
        else np.zeros(1, np.int64)
    )
    release(counts)

    order = np.argsort(hashes)
    vocab = hashes[order], np.append(order + _FIRST_WORD, _UNKNOWN).astype(np.int32)
    freqs = np.concatenate([[texts.count(), 0], freqs])
    num_shards = max(_MIN_SHARDS, math.ceil(total_words / shard_words))
    # Salt frequent words so that no word fills more than a quarter of any shard.
    shards_per_word = np.minimum(
        4 * num_shards * freqs // max(total_words, 1) + 1, num_shards
    )
    broadcast = texts.sparkSession.sparkContext.broadcast
    offsets = sizes_to_offsets(shards_per_word).astype(np.int32)
    return _Lexicon(
        broadcast(vocab),
        broadcast(bloom_filter),
        broadcast(offsets),
        num_shards,
        num_hashed,
    )


def _build_bloom_filter(hashes: DataFrame, max_items: int) -> np.ndarray:
    """Build a Bloom filter for up to ``max_items`` hashes, each setting two bits in one cell."""
    bloom_filter = np.zeros(min(max_items // 4 + 1, _MAX_BLOOM_CELLS), np.int64)
    cell = F.shiftright("hash", 12) % len(bloom_filter)
    bits = F.expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )
    cell_masks = hashes.toDF("hash").groupBy(cell).agg(F.bit_or(bits)).toArrow()
    bloom_filter[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return bloom_filter


def _build_block_batch(
    shards: Iterable[int], blocks: Iterable[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array(shards, pa.int32()), "block": pa.array(blocks, pa.binary())}
    )


def _group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard with the indices where it occurs."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for run in runs(shards[order]):
        yield int(shards[order[run.start]]), order[run]


def _pack_counts(ngrams: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted n-gram counts, delta-encoding each id while its prefix is unchanged."""
    hashes = get_hashed_ids(ngrams)
    is_new_prefix = np.zeros(len(counts), bool)
    columns = compact_ids(ngrams, hashes)
    for ids in columns:
        deltas = np.diff(ids, prepend=0)
        np.copyto(ids, deltas, where=~is_new_prefix)
        is_new_prefix |= deltas != 0
    return pack_block(hashes, counts, *columns)


def _unpack_counts(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts, *columns = unpack_block(block)
    ngrams = np.empty((len(columns), len(counts)), np.int64)
    is_new_prefix = np.zeros(len(counts), bool)
    for ids in ngrams:
        deltas = columns.pop(0)
        deltas.cumsum(out=ids)
        has_changed = deltas != 0
        offsets = np.subtract(ids, deltas, out=deltas)
        offsets *= is_new_prefix
        ids -= np.maximum.accumulate(offsets, out=offsets)
        restore_ids(ids, hashes)
        is_new_prefix |= has_changed
    return ngrams, counts


def _pack_counts_by_shard(
    shards: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    blocks = {
        shard: _pack_counts(
            *merge_ngram_counts([(ngrams.take(indices, axis=1), counts[indices])])
        )
        for shard, indices in _group_by_shard(shards)
    }
    return _build_block_batch(blocks, blocks.values())


def _count_trigrams(texts: DataFrame, lexicon: _Lexicon) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            text_indices, ngrams = lexicon.trigrams(chunk["text"])
            yield _pack_counts_by_shard(
                lexicon.shard_of(ngrams), ngrams, np.ones_like(text_indices)
            )

    return texts.mapInArrow(count_partition, _BLOCK_SCHEMA)


def _count_continuations(trigrams: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Emit each shard's bigram continuation counts to every shard of the bigram's first word."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in iter_rows(batches):
            ngrams, counts = _unpack_counts(block)
            ngrams, counts = merge_ngram_counts([(ngrams[::2], np.ones_like(counts))])
            first_shards = lexicon.first_shards(ngrams[0])
            shards_per_word = lexicon.spreads_of(ngrams[0])
            source_indices = np.repeat(np.arange(len(counts)), shards_per_word)
            for shard, indices in _group_by_shard(
                concat_ranges(first_shards, shards_per_word) % lexicon.shards
            ):
                bigram_indices = source_indices[indices]
                yield _build_block_batch(
                    [shard],
                    [
                        _pack_counts(
                            ngrams.take(bigram_indices, axis=1), counts[bigram_indices]
                        )
                    ],
                )

    return trigrams.mapInArrow(count_partition, _BLOCK_SCHEMA)


def _count_hashed_words(
    bigrams: DataFrame, lexicon: _Lexicon
) -> tuple[DataFrame, np.ndarray, int]:
    """Compute each hashed word's continuation count and store it in every shard with that word.

    Also returns a histogram of those counts (bins 0 to 4, and 5 or more) and their sum.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, block in iter_rows(batches):
            prev_ids, word_ids = ngrams = _unpack_counts(block)[0]
            hashes = get_hashed_ids(ngrams)
            first_copy_ids = word_ids[lexicon.first_shards(prev_ids) == shard]
            counts = np.bincount(
                lookup_indices(hashes, first_copy_ids), minlength=len(hashes) + 1
            )[:-1]
            yield pa.record_batch(
                {"shard": np.full(len(counts), shard), "word": hashes, "n": counts}
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, word_ids, counts = (column.to_numpy() for column in batch.columns)
            yield _pack_counts_by_shard(shards, word_ids[None], counts)

    histogram, total = np.zeros(6, np.int64), 0
    if not lexicon.unlisted_words:
        return bigrams.limit(0), histogram, total
    partial_counts = bigrams.mapInArrow(
        count_partition, "shard long, word long, n long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(
            F.sum("n").alias("n"), F.collect_list("shard").alias("shards")
        )
    )
    bins = word_counts.groupBy(F.least("n", F.lit(5))).agg(F.count("*"), F.sum("n"))
    for bin_index, num_words, bin_total in bins.collect():
        histogram[bin_index], total = num_words, total + bin_total
    partial_blocks = word_counts.select(F.explode("shards"), "word", "n").mapInArrow(
        pack_partition, _BLOCK_SCHEMA
    )
    blocks = _merge_shard_counts(partial_blocks, lexicon.shards)
    release(word_counts)
    return blocks, histogram, total


def _merge_shard_counts(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Merge partial counts into one block per shard and materialize the result."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(iter_rows(batches), itemgetter(0)):
            merged = merge_ngram_counts(_unpack_counts(block) for _, block in rows)
            yield _build_block_batch([shard], [_pack_counts(*merged)])

    partitioned = blocks.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard"
    )
    return materialize(partitioned.mapInArrow(merge_partition, _BLOCK_SCHEMA))


def _collect_count_stats(
    trigrams: DataFrame, bigrams: DataFrame, lexicon: _Lexicon
) -> dict[str, np.ndarray]:
    """Collect counts of counts, word totals per shard and vocabulary continuation counts."""

    def build_histogram(
        name: str, keys: np.ndarray, weights: np.ndarray | None = None
    ) -> pa.RecordBatch:
        totals = np.bincount(keys, weights).astype(np.int64)
        keys = np.flatnonzero(totals)
        return pa.record_batch(
            {"name": pa.repeat(name, len(keys)), "key": keys, "n": totals[keys]}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, block, kind in iter_rows(batches):
            ngrams, counts = _unpack_counts(block)
            if kind == _TRIGRAMS:
                yield build_histogram("trigram_count", counts[counts <= 4])
                yield build_histogram(
                    "shard", np.array([shard]), counts.sum(keepdims=True)
                )
            else:
                prev_ids, word_ids = ngrams
                is_first_copy = lexicon.first_shards(prev_ids) == shard
                yield build_histogram(
                    "bigram_count", counts[is_first_copy & (counts <= 4)]
                )
                yield build_histogram(
                    "word", word_ids[is_first_copy & (word_ids < NUM_VOCAB_IDS)]
                )

    blocks = trigrams.select("*", F.lit(_TRIGRAMS)).union(
        bigrams.select("*", F.lit(_BIGRAMS))
    )
    partial_stats = blocks.mapInArrow(count_partition, "name string, key long, n long")
    stats_table = (
        partial_stats.groupBy("name", "key").agg(F.sum("n").alias("n")).toArrow()
    )
    sizes = dict(
        trigram_count=5, bigram_count=5, shard=lexicon.shards, word=len(lexicon.spreads)
    )
    stats = {name: np.zeros(size, np.int64) for name, size in sizes.items()}
    for name, histogram in stats.items():
        rows = stats_table.filter(pc.equal(stats_table["name"], name))
        histogram[rows["key"].to_numpy()] = rows["n"].to_numpy()
    return stats


def _replicate_shards(counts: DataFrame, replica_counts: np.ndarray) -> DataFrame:
    """Emit each shard's counts once per replica, using the replica id as ``shard``."""
    offsets = F.from_json(
        F.lit(str(sizes_to_offsets(replica_counts).tolist())), "array<int>"
    )
    replica_ids = F.sequence(offsets[F.col("shard")], offsets[F.col("shard") + 1] - 1)
    return counts.select(F.explode(replica_ids).alias("shard"), "block")


def _sum_fixed_point(
    nats: np.ndarray, text_indices: np.ndarray, min_length: int = 0
) -> np.ndarray:
    """Sum ``nats`` per text as fixed-point integers."""
    return np.bincount(text_indices, np.rint(nats * _UNITS_PER_NAT), min_length).astype(
        np.int64
    )


def _build_lookup_requests(
    texts: DataFrame, model: LanguageModel, replica_counts: np.ndarray
) -> DataFrame:
    """Pack each chunk's trigrams into one request block per shard, routed to a single replica.

    Trigrams reference their text by its index in the chunk. Document keys are sent only once, in a
    manifest (``_ROSTER``) that also holds each text's trigram count and the partial score of the
    trigrams that need no shard lookup.
    """
    lexicon = model.lexicon
    vocab_probs = model.listed_probabilities
    replica_offsets = sizes_to_offsets(replica_counts)

    def build_requests(chunk: pa.RecordBatch) -> pa.RecordBatch:
        keys = chunk["key"].to_numpy()
        chunk_id = xxhash.xxh64_intdigest(keys.tobytes()) >> 1
        text_indices, ngrams = lexicon.trigrams(chunk["text"])
        prev_ids, _, word_ids = ngrams
        is_local = (prev_ids == _UNKNOWN) & (word_ids < NUM_VOCAB_IDS)
        local_scores = _sum_fixed_point(
            -np.log(vocab_probs.value[word_ids[is_local]]),
            text_indices[is_local],
            len(keys),
        )
        manifest = pack_block(
            np.diff(keys, prepend=0), np.bincount(text_indices), local_scores
        )
        shards = [chunk_id % replica_offsets[-1]]
        blocks = [manifest]
        kinds = [_ROSTER]
        request_indices = np.flatnonzero(prev_ids != _UNKNOWN)
        for shard, indices in _group_by_shard(
            lexicon.shard_of(ngrams)[request_indices]
        ):
            shard_ngrams = ngrams.take(request_indices[indices], axis=1)
            shard_text_indices = text_indices[request_indices[indices]]
            order = np.argsort(ngram_sort_keys(shard_ngrams))
            shards.append(replica_offsets[shard] + chunk_id % replica_counts[shard])
            blocks.append(
                _pack_counts(
                    shard_ngrams.take(order, axis=1), shard_text_indices[order]
                )
            )
            kinds.append(_QUESTIONS)
        columns = _build_block_batch(shards, blocks).columns
        columns += [pa.array(kinds, pa.int32()), pa.repeat(chunk_id, len(kinds))]
        return pa.record_batch(columns, ["shard", "block", "kind", "portion"])

    # Sort first so that a retried task produces the same chunks.
    return texts.sortWithinPartitions("key", "text").mapInArrow(
        lambda batches: map(build_requests, _iter_chunks(batches)),
        f"{_BLOCK_SCHEMA}, kind int, portion long",
    )


def _score_lookup_requests(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum negative log probabilities per text for each request, passing manifests through."""
    discounts_by_kind = {
        _BIGRAMS: model.bigram_discounts,
        _TRIGRAMS: model.trigram_discounts,
    }
    unigrams = model.unigrams
    vocab_probs = model.listed_probabilities

    def get_unigram_probs(
        ids: np.ndarray, hashes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return unigram probabilities, treating hashed words missing from the shard as unseen."""
        probs = vocab_probs.value.take(ids, mode="clip")
        is_hashed = ids >= NUM_VOCAB_IDS
        probs[is_hashed] = unigrams.probabilities(
            counts[lookup_indices(hashes, ids[is_hashed])]
        )
        return probs

    def score_request(
        block: bytes, tables: dict[int, NgramTable], *hashed_counts: np.ndarray
    ) -> bytes:
        ngrams, text_indices = _unpack_counts(block)
        prev_ids, _, word_ids = ngrams
        probs = unigram_probs = get_unigram_probs(word_ids, *hashed_counts)
        for kind, table in tables.items():
            probs = table.interpolate(
                ngrams if kind == _TRIGRAMS else ngrams[::2], probs
            )
        # Defer a hashed word's unigram term to the next trigram, whose shard always has its count.
        nats = -np.log(probs)
        is_deferred = word_ids >= NUM_VOCAB_IDS
        is_prev_deferred = prev_ids >= NUM_VOCAB_IDS
        nats[is_deferred] += np.log(unigram_probs[is_deferred])
        nats[is_prev_deferred] -= np.log(
            get_unigram_probs(prev_ids[is_prev_deferred], *hashed_counts)
        )
        scores = _sum_fixed_point(nats, text_indices)
        indices = np.flatnonzero(scores)
        return pack_block(
            np.diff(indices, prepend=0), np.abs(scores[indices]), scores[indices] < 0
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            tables = {}
            hashed_counts = (np.empty(0, np.int64), np.zeros(1, np.int64))
            for _, block, kind, chunk_id in rows:
                if kind in (_ROSTER, _QUESTIONS):
                    response = (
                        block
                        if kind == _ROSTER
                        else score_request(block, tables, *hashed_counts)
                    )
                    yield pa.record_batch(
                        {"portion": [chunk_id], "kind": [kind], "block": [response]}
                    )
                elif kind == _WORDS:
                    (hashes,), counts = _unpack_counts(block)
                    hashed_counts = hashes, np.append(counts, 0)
                else:
                    tables[kind] = NgramTable(
                        *_unpack_counts(block), discounts_by_kind[kind]
                    )

    return blocks.mapInArrow(score_partition, "portion long, kind long, block binary")


def _aggregate_document_scores(responses: DataFrame) -> DataFrame:
    """Sum the partial scores from all shards into one row per document in each chunk."""

    def sum_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Chunks with identical keys share a chunk id, so a group may contain several manifests.
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            scores = event_counts = 0
            for _, kind, block in rows:
                if kind == _ROSTER:
                    key_deltas, trigram_counts, local_scores = unpack_block(block)
                    scores = scores + local_scores
                    event_counts = event_counts + trigram_counts
                else:
                    index_deltas, abs_scores, is_negative = unpack_block(block)
                    scores[index_deltas.cumsum()] += np.where(
                        is_negative, -abs_scores, abs_scores
                    )
            yield pa.record_batch(
                dict(key=key_deltas.cumsum(), surprise=scores, events=event_counts)
            )

    partitioned = responses.repartition("portion").sortWithinPartitions(
        "portion", "kind"
    )
    return partitioned.mapInArrow(sum_scores, "key long, surprise long, events long")
