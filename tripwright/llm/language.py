"""Language identification with unigram models that marginalize over all segmentations.

Each language is modeled as a distribution over the pieces of one public byte-level vocabulary. A word's likelihood
is summed over all its segmentations with the forward algorithm. No piece spans two words, so a text's likelihood
is the product of its word likelihoods. The probabilities are learned by expectation maximisation (Kudo, 2018)
from the word counts of the full training set.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.evaluation import evaluate_once
from tripwright.llm.corpus import (
    in_fold,
    read_corpus_table,
    repartition_evenly,
    unique_column_name,
    whole_text,
)
from tripwright.llm.kernels.chunks import ChunkCache
from tripwright.llm.kernels.lattice import Lattice, PieceTrie
from tripwright.llm.kernels.ragged import Ragged, concat_ranges
from tripwright.llm.kernels.words import Words
from tripwright.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tripwright.llm.workers import (
    LARGE_SLICE,
    kernel_udf,
    cache_per_worker,
    slice_batches,
    iter_slices,
)
from tripwright.storage import materialize, scratch_scope

UNDETERMINED = "und"
MIN_SCORE = 0.65
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Limits the size of the model, which is collected to the driver and broadcast.
MAX_LANGUAGES = 500

# Longer words are split into chunks of this many bytes to bound the lattice depth. No chunk is dropped.
_LONGEST_WORD = 255
# Bytes of input words per lattice; divided by the number of languages scored at once.
_LATTICE_BYTES = 1 << 18
# Each language is interpolated with the average distribution so that unseen pieces get nonzero probability.
_BACKGROUND_SHARE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """`log_probabilities` has a row for each of the `pieces` and a column for each of the sorted `languages`."""

    pieces: Sequence[bytes]
    languages: Sequence[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of `lang_pred`, the most likely language (the first on ties), and its posterior `score`.

        The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        model_args = (
            self.pieces,
            self.languages,
            self.log_probabilities.astype(np.float32),
            self.log_priors,
        )
        get_identifier = cache_per_worker(
            SparkSession.active(), _LanguageIdentifier, *model_args
        )

        def identify(texts: pa.Array) -> pa.Array:
            return get_identifier().predict(texts)

        text_with_letters = F.when(whole_text(text).rlike(r"\p{L}"), whole_text(text))
        return kernel_udf(
            identify, "struct<lang_pred:string,score:double>", LARGE_SLICE
        )(text_with_letters)


def train_language_model(
    docs: DataFrame, vocabulary_path: str, iterations: int = 2
) -> LanguageModel:
    """Train on the `text` and `lang` of all rows with a non-null `lang`, using the vocabulary in a rank file.

    Duplicate rows are each counted. Empty input produces a model with no languages.
    """
    spark = docs.sparkSession
    pieces = list(read_ranks(vocabulary_path))
    labelled_docs = docs.where(F.col("lang").isNotNull()).select(
        "lang", whole_text().alias("text")
    )
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = list(doc_counts)
    log_probabilities = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    if languages:
        get_trie = cache_per_worker(spark, PieceTrie, pieces)
        with scratch_scope(spark):
            words = repartition_evenly(
                materialize(_count_words(labelled_docs, languages))
            )
            for _ in range(iterations):
                log_probabilities = _smoothed_log_probabilities(
                    _expected_counts(words, get_trie, log_probabilities)
                )
    return LanguageModel(
        pieces, languages, log_probabilities, np.log(list(doc_counts.values()))
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Filter `docs` to rows predicted to be in one of `languages` with a score of at least `min_score`.

    All columns are preserved. `languages` defaults to all the model's languages. Texts with no letters are dropped.
    """
    prediction_col = unique_column_name(docs, "language")
    is_allowed = F.col(prediction_col)["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    predictions = docs.withColumn(prediction_col, evaluate_once(model.predict()))
    return predictions.where(
        is_allowed & (F.col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


def _split(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the lowercased words of all texts and the index of each text's first word."""
    words = Words(pc.utf8_lower(texts))
    tokens = words.spellings()
    long_words = np.flatnonzero(tokens.lengths > _LONGEST_WORD)
    splits = (tokens.lengths[long_words] - 1) // _LONGEST_WORD
    word_ids = np.repeat(long_words, splits)
    offsets = np.insert(
        tokens.offsets,
        word_ids + 1,
        tokens.offsets[word_ids] + concat_ranges(1, splits) * _LONGEST_WORD,
    )
    return Ragged(tokens.values, offsets), words.offsets + np.searchsorted(
        word_ids, words.offsets
    )


def _build_lattice(words: pa.Array, trie: PieceTrie) -> Lattice:
    """Build the segmentation lattice of `words`, prefixing each with a space as in running text."""
    raw = Ragged.from_binary(words)
    return Lattice(
        Ragged.of_lengths(
            np.insert(raw.values, raw.offsets[:-1], ord(" ")), raw.lengths + 1
        ),
        trie,
    )


def _count_words(labelled_docs: DataFrame, languages: list[str]) -> DataFrame:
    """Count word occurrences per language. Map-side aggregation keeps common words from becoming hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", LARGE_SLICE):
            for lang in batch["lang"].unique():
                words, _ = _split(batch["text"].filter(pc.equal(batch["lang"], lang)))
                unique_words, counts = words.to_binary().value_counts().flatten()
                lang_ids = np.full(
                    len(unique_words), languages.index(lang.as_py()), np.int32
                )
                yield pa.record_batch(
                    {
                        "language": lang_ids,
                        "word": unique_words.cast(pa.binary()),
                        "count": counts,
                    }
                )

    partial_counts = labelled_docs.mapInArrow(
        count_partition, "language int, word binary, count bigint"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _expected_counts(
    words: DataFrame, get_trie: Callable[[], PieceTrie], log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece per language under the current probabilities (the E-step)."""
    log_probs_bc = words.sparkSession.sparkContext.broadcast(log_probabilities)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(log_probs_bc.value.size)
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            lattice = _build_lattice(batch["word"], get_trie())
            flat_indices = (
                lattice.pieces * log_probs_bc.value.shape[1]
                + batch["language"].to_numpy()[lattice.words]
            )
            edge_posteriors = lattice.edge_shares(log_probs_bc.value.take(flat_indices))
            np.add.at(
                expected,
                flat_indices,
                edge_posteriors * batch["count"].to_numpy()[lattice.words],
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(expected), "count": expected[expected != 0]}
        )

    totals = (
        words.mapInArrow(run_e_step, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros_like(log_probabilities)
    counts.put(totals[0].to_numpy(), totals[1].to_numpy())
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert expected counts to smoothed log-probabilities (the M-step)."""
    counts = counts + 1 / len(counts)
    language_probs = counts / counts.sum(axis=0)
    background = (1 - _BACKGROUND_SHARE) * language_probs.mean(
        axis=1, keepdims=True
    ) + _BACKGROUND_SHARE / len(counts)
    return np.log(
        (1 - _BACKGROUND_SHARE) * language_probs + _BACKGROUND_SHARE * background
    )


class _LanguageIdentifier:
    def __init__(
        self,
        pieces: list[bytes],
        languages: list[str],
        log_probabilities: np.ndarray,
        log_priors: np.ndarray,
    ):
        self._trie = PieceTrie(pieces)
        self._languages = np.array(languages, object)
        self._log_probabilities = log_probabilities
        self._log_priors = log_priors
        self._cache = ChunkCache(
            self._word_log_likelihoods, np.float32, width=len(languages)
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if len(self._languages):
            valid_indices, texts = np.flatnonzero(texts.is_valid()), texts.drop_null()
            chunks = iter_slices(texts, 4 * LARGE_SLICE // len(self._languages))
            log_joint = (
                np.concatenate(
                    [self._log_likelihoods(texts[chunk]) for chunk in chunks]
                )
                + self._log_priors
            )
            languages[valid_indices] = self._languages[log_joint.argmax(axis=1)]
            scores[valid_indices] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        words, offsets = _split(texts)
        return Ragged(
            self._cache.rows_for(words).values.reshape(-1, len(self._languages)),
            offsets,
        ).sums()

    def _word_log_likelihoods(self, words: pa.Array) -> Ragged:
        width = len(self._languages)
        lattices = (
            _build_lattice(words[chunk], self._trie)
            for chunk in iter_slices(words, _LATTICE_BYTES // width)
        )
        rows = [
            lattice.log_likelihoods(
                self._log_probabilities.take(lattice.pieces, axis=0)
            )
            for lattice in lattices
        ]
        return Ragged(np.concatenate(rows).ravel(), np.arange(len(words) + 1) * width)


def train_holdout_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a model on the documents in `data_dir`, excluding the 25% holdout fold."""
    train_docs = read_corpus_table(spark, data_dir, "documents").where(~in_fold(2, 4))
    return train_language_model(train_docs, resolve_tokenizer_path(VOCABULARY_FILE))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the holdout fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = train_holdout_model(spark, data_dir).predict()
    return docs.select("doc_id", prediction.alias("best")).select(
        "doc_id", in_fold(2, 4).alias("held_out"), "best.*"
    )
