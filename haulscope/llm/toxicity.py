"""Score texts for toxicity with a bidirectional GRU over word and character inputs.

Each text is split into overlapping windows that cover all of its words. Its score is the maximum
window score, so one insult in a long text is not diluted. The input for each word is its word
embedding concatenated with a max-pooled embedding of its character n-grams, which also handles
out-of-vocabulary spellings.

Labels apply to whole texts, so training alternates between finding each text's highest-scoring
window and training on those windows. To make a few hundred labels sufficient, one component of
every embedding is count-based rather than learned: how strongly the word or n-gram is associated
with toxic texts, following Wang and Manning (2012). Training uses leave-one-out counts, so a
training text is treated the same way as an unseen text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulscope.llm import recurrent
from haulscope.llm.columns import unique_column_name
from haulscope.llm.tasks import chunk_slices, with_score
from haulscope.llm.training import (
    Adam,
    ConstantScore,
    Sample,
    Weights,
    sample_labelled_texts,
    sigmoid,
)
from haulscope.llm.words import (
    TokenizedTexts,
    indices_within_runs,
    lengths_to_offsets,
    mix_bits,
    flatten_to_bytes,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_HIDDEN_SIZE = 12
_EMBEDDING_DIM = 8
_MAX_KNOWN_WORDS = 2**17
_MAX_KNOWN_WORD_BYTES = 64
_NGRAM_BYTES = (4, 6)
_NGRAM_TABLE_BITS = 19

_TRAINING_STEPS = 300
_SEARCH_STEPS = (100, 200)
_WINDOWS_PER_CLASS = 32
_REPETITIVE_WINDOWS = 8
_INPUT_RATE = 0.03

# A word that indicates toxicity is assumed to occur in clean texts at this fraction of their
# baseline share.
_RARITY = 0.05

# Chunk and batch sizes that keep intermediate arrays small.
_COUNT_CHUNK_BYTES = 512 * 1024
_NGRAM_CHUNK_BYTES = 64 * 1024
_WINDOW_BATCH_SIZE = 256

ToxicityModel = Callable[[pa.Array], np.ndarray]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 32 * 1024 * 1024,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of whole texts from ``docs``, capped at ``max_rows`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Each class gets half of the sample. Null
    labels are ignored and rows are deduplicated. If a class is missing, the model returns a
    constant score: the only label present, or 0 if there is none.
    """
    model = fit_network(
        sample_labelled_texts(docs, labels, max_rows, max_bytes, balanced=True), seed
    )
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 as ``column``, replacing any column of that name.

    Only ``text`` is read, without truncation. Null and empty texts score 0. Rows are otherwise
    unchanged.
    """
    return with_score(docs, model, column)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    score_column = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_column)
        .filter(col(score_column) < threshold)
        .drop(score_column)
    )


class _Windows:
    """A batch of texts split into overlapping word windows, with each word's character n-grams."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts.of(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary), punctuation
        ).dictionary_encode()
        self.words = TokenizedTexts(
            normalized.dictionary,
            normalized.indices.to_numpy()[words.codes],
            words.offsets,
        )
        self.grams, self.gram_offsets = _hash_character_ngrams(self.words.vocabulary)

        # The last window is aligned to the end of the text, so only texts shorter than one window
        # are padded.
        last_starts = np.maximum(words.lengths - WINDOW_WORDS, 0)
        window_counts = np.where(
            words.lengths > 0, -(-last_starts // WINDOW_STRIDE) + 1, 0
        )
        self.owners = np.repeat(np.arange(len(window_counts)), window_counts)
        relative_starts = np.minimum(
            indices_within_runs(window_counts) * WINDOW_STRIDE, last_starts[self.owners]
        )
        self._starts = words.offsets[self.owners] + relative_starts

    def read(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word codes, one column per selected window, and a mask that is false for padding."""
        positions = np.arange(WINDOW_WORDS)[:, None]
        mask = positions < self.words.lengths[self.owners[indices]]
        return self.words.codes[self._starts[indices] + positions * mask], mask

    def rate(
        self, score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Score every window by applying ``score_fn`` to batches from :meth:`read`."""
        scores = np.empty(len(self.owners))
        for start in range(0, len(scores), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            scores[batch] = score_fn(*self.read(batch))
        return scores

    def grams_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-grams of the given words and the n-gram count per word."""
        counts = self.gram_offsets[codes + 1] - self.gram_offsets[codes]
        indices = np.repeat(self.gram_offsets[codes], counts) + indices_within_runs(
            counts
        )
        return self.grams[indices], counts

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has words."""
        order = np.lexsort((-scores, self.owners))
        return order[np.diff(self.owners, prepend=-1) > 0]


@dataclass(frozen=True)
class _EmbeddingTable:
    """One embedding column per word or n-gram: count-based ``evidence``, then ``learned`` rows."""

    evidence: np.ndarray
    learned: np.ndarray

    def rows(self) -> list[np.ndarray]:
        return [self.evidence, *self.learned]


@dataclass(frozen=True)
class _Network:
    """The toxicity model (at most 30 MB). Unknown words share the last column of ``word_table``."""

    known_words: pa.Array
    word_table: _EmbeddingTable
    gram_table: _EmbeddingTable
    weights: Weights

    def __call__(self, texts: pa.Array) -> np.ndarray:
        windows = _Windows(texts)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.owners, sigmoid(self.logits(windows)))
        return scores

    def word_entries(self, vocabulary: pa.Array) -> np.ndarray:
        return (
            pc.index_in(vocabulary, self.known_words)
            .fill_null(len(self.known_words))
            .to_numpy()
        )

    def vectors(
        self, word_ids: np.ndarray, ngrams: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return one row per word: its word embedding, then its max-pooled n-gram embedding."""
        word_features = [row.take(word_ids) for row in self.word_table.rows()]
        ngram_features = [
            np.maximum.reduceat(row.take(ngrams), offsets[:-1])
            for row in self.gram_table.rows()
        ]
        return np.column_stack([*word_features, *ngram_features])

    def vocabulary_vectors(self, windows: _Windows) -> np.ndarray:
        word_ids = self.word_entries(windows.words.vocabulary)
        return self.vectors(word_ids, windows.grams, windows.gram_offsets)

    def logits(self, windows: _Windows) -> np.ndarray:
        embeddings = self.vocabulary_vectors(windows)
        return windows.rate(
            lambda codes, mask: recurrent.logits(
                self.weights, embeddings.take(codes, axis=0).mT, mask
            )
        )


class _TrainingClass:
    """The training texts of one class, with a view of the network using leave-one-out counts."""

    def __init__(self, texts: pa.Array, network: _Network, is_clean: bool):
        self._windows = _Windows(texts)
        self._network = network
        self._is_clean = is_clean
        self._entries = network.word_entries(self._windows.words.vocabulary)
        self._evidence = network.vocabulary_vectors(self._windows)[
            :, ::_EMBEDDING_DIM
        ].sum(axis=1)
        initial_scores = self._windows.rate(
            lambda codes, _: self._evidence[codes].max(axis=0)
        )
        self._worst = self._windows.worst(initial_scores)

    def search_worst_windows(self) -> None:
        self._worst = self._windows.worst(self._network.logits(self._windows))

    def draw(self, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, Callable]:
        """Sample a mini-batch from the highest-scoring window of each text.

        Return the inputs, their mask and a callback that updates the embeddings from the gradient
        of the inputs.
        """
        codes, mask = self._windows.read(rng.choice(self._worst, _WINDOWS_PER_CLASS))
        if self._is_clean:
            # Data augmentation: a clean word stays clean when repeated, even if its spelling
            # resembles a toxic word.
            for window in codes.T[:_REPETITIVE_WINDOWS]:
                top_word_code = window[self._evidence[window].argmax()]
                window[: rng.integers(WINDOW_WORDS) + 1] = top_word_code
        unique_codes, codes = np.unique(codes, return_inverse=True)
        word_ids = self._entries[unique_codes]
        ngrams, counts = self._windows.grams_of(unique_codes)
        embeddings = self._network.vectors(word_ids, ngrams, lengths_to_offsets(counts))

        def update_embeddings(d_inputs: np.ndarray) -> None:
            # Use plain SGD so that rare words get small updates and are not memorised.
            updates = np.zeros_like(embeddings)
            np.add.at(updates, codes[mask], _INPUT_RATE * d_inputs.mT[mask])
            np.subtract.at(
                self._network.word_table.learned.T,
                word_ids,
                updates[:, 1:_EMBEDDING_DIM],
            )

            table = self._network.gram_table.learned
            ngram_dims = slice(_EMBEDDING_DIM + 1, None)
            ngram_to_word = np.repeat(np.arange(len(unique_codes)), counts)
            rows, maxima = np.nonzero(
                table[:, ngrams] == embeddings[ngram_to_word, ngram_dims].T
            )
            np.subtract.at(
                table,
                (rows, ngrams[maxima]),
                updates[:, ngram_dims][ngram_to_word[maxima], rows],
            )

        return embeddings[codes].mT, mask, update_embeddings


def fit_network(sample: Sample, seed: int = 0) -> ToxicityModel:
    """Train on an in-memory sample. The result is deterministic for a given sample and seed."""
    sample = sample.without_empty_texts()
    if not sample.has_both_classes():
        return ConstantScore(float(sample.labels.max(initial=0)))

    rng = np.random.default_rng(seed)
    known_words, word_counts, ngram_counts = _count_features(sample)
    weights = recurrent.init_weights(2 * _EMBEDDING_DIM, _HIDDEN_SIZE, rng)
    word_embeddings = np.zeros((_EMBEDDING_DIM - 1, word_counts.shape[1]), np.float32)
    ngram_embeddings = rng.normal(
        0, 0.001, (_EMBEDDING_DIM - 1, ngram_counts.shape[1])
    ).astype(np.float32)

    def build_network(held_out_label: int | None) -> _Network:
        word_table = _EmbeddingTable(
            _evidence(word_counts, held_out_label), word_embeddings
        )
        ngram_table = _EmbeddingTable(
            _evidence(ngram_counts, held_out_label), ngram_embeddings
        )
        return _Network(known_words, word_table, ngram_table, weights)

    classes = [
        _TrainingClass(
            sample.texts.filter(sample.labels == label),
            build_network(label),
            is_clean=label == 0,
        )
        for label in (0, 1)
    ]
    labels = np.repeat(np.float32([0, 1]), _WINDOWS_PER_CLASS)
    optimizer = Adam(weights, rate=0.01)
    for step in range(_TRAINING_STEPS):
        if step in _SEARCH_STEPS:
            for training_class in classes:
                training_class.search_worst_windows()
        inputs, mask, update_fns = zip(
            *(training_class.draw(rng) for training_class in classes)
        )
        inputs, mask = np.dstack(inputs), np.hstack(mask)
        gradients, d_inputs = recurrent.compute_gradients(weights, inputs, mask, labels)
        optimizer.step(gradients, 1 - step / _TRAINING_STEPS)
        for update_embeddings, d_class_inputs in zip(
            update_fns, np.dsplit(d_inputs, 2)
        ):
            update_embeddings(d_class_inputs)

    # Training batches were balanced, so adjust the bias to restore the class prior of all labels.
    weights["output_bias"] += np.log(
        sample.positive_share / (1 - sample.positive_share)
    )
    return build_network(None)


def _count_features(sample: Sample) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the most common words, and per-class document frequencies for them and all n-grams."""
    chunk_counts = []
    ngram_counts = np.zeros((2, 2**_NGRAM_TABLE_BITS), np.int64)
    for chunk in chunk_slices(sample.texts, _COUNT_CHUNK_BYTES):
        windows = _Windows(sample.texts[chunk])
        labels = sample.labels[chunk]
        words = windows.words
        doc_freqs = _count_texts_per_class(
            words.owners, words.codes, labels, len(words.vocabulary)
        )
        chunk_counts.append((words.vocabulary, doc_freqs.astype(np.int32)))
        ngrams, counts = windows.grams_of(words.codes)
        text_ids = np.repeat(words.owners, counts)
        ngram_counts += _count_texts_per_class(
            text_ids, ngrams, labels, 2**_NGRAM_TABLE_BITS
        )

    vocabularies, doc_freqs = zip(*chunk_counts)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    word_counts = np.array(
        [
            np.bincount(merged.indices.to_numpy(), freqs)
            for freqs in np.hstack(doc_freqs)
        ]
    )
    short_word_ids = np.flatnonzero(
        pc.binary_length(merged.dictionary).to_numpy() <= _MAX_KNOWN_WORD_BYTES
    )
    clean_counts, toxic_counts = word_counts[:, short_word_ids]
    known_word_ids = short_word_ids[
        np.lexsort((-toxic_counts, -clean_counts - toxic_counts))[:_MAX_KNOWN_WORDS]
    ]
    counts_with_unknown = np.pad(word_counts[:, known_word_ids], ((0, 0), (0, 1)))
    return merged.dictionary.take(known_word_ids), counts_with_unknown, ngram_counts


def _evidence(counts: np.ndarray, held_out_label: int | None) -> np.ndarray:
    """Compute a clipped, log-scaled log-likelihood ratio for each feature.

    The ratio compares the hypotheses "rare in clean texts" and "independent of the class". If
    ``held_out_label`` is set, one text with that label is excluded from the counts.
    """
    clean_share = (counts[0].sum() + 1) / (counts.sum() + 2)
    toxic_weight = np.log((1 - clean_share * _RARITY) / (1 - clean_share))
    clean_counts, toxic_counts = (
        np.maximum(counts[label] - (label == held_out_label), 0) for label in (0, 1)
    )
    log_ratio = toxic_counts * toxic_weight + clean_counts * np.log(_RARITY)
    return np.log1p(np.maximum(log_ratio, 0) / 4).astype(np.float32)


def _count_texts_per_class(
    text_ids: np.ndarray, features: np.ndarray, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Count the clean texts (row 0) and toxic texts (row 1) that contain each feature."""
    pairs = np.sort(text_ids * num_features + features)
    pair_text_ids, pair_features = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], num_features
    )
    flat_indices = labels.astype(np.intp)[pair_text_ids] * num_features + pair_features
    return np.bincount(flat_indices, minlength=2 * num_features).reshape(
        2, num_features
    )


def _hash_character_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of each space-padded word, and each word's offset into them.

    N-grams start at every byte where the shortest n-gram fits, and always at the first byte. They
    are truncated at the end of the padded word.
    """
    space = pa.scalar(" ", vocabulary.type)
    empty = pa.scalar("", vocabulary.type)
    padded = pc.binary_join_element_wise(space, vocabulary, space, empty)
    counts = np.maximum(pc.binary_length(padded).to_numpy() - min(_NGRAM_BYTES) + 1, 1)
    row_offsets = lengths_to_offsets(counts)
    ngrams = np.empty((row_offsets[-1], len(_NGRAM_BYTES)), np.int32)
    for chunk in chunk_slices(padded, _NGRAM_CHUNK_BYTES):
        buffer, offsets = flatten_to_bytes(padded[chunk])
        starts = np.repeat(offsets[:-1], counts[chunk]) + indices_within_runs(
            counts[chunk]
        )
        remaining = np.repeat(offsets[1:], counts[chunk]) - starts
        eight_bytes = np.ndarray(
            len(buffer), ">u8", np.pad(buffer, (0, 8)), strides=(1,)
        )[starts]
        for column, size in zip(
            ngrams[row_offsets[chunk.start] : row_offsets[chunk.stop]].T, _NGRAM_BYTES
        ):
            packed = eight_bytes >> (64 - 8 * np.minimum(remaining, size)).astype(
                np.uint64
            )
            column[:] = mix_bits(packed) >> np.uint64(64 - _NGRAM_TABLE_BITS)
    return ngrams.ravel(), row_offsets * len(_NGRAM_BYTES)
