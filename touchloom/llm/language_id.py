"""Word-level language identification with a linear-chain conditional random field (CRF; Lafferty et al., 2001).

Each line is a sequence of words. A word's affixes, character n-grams and lexicon entries give an emission score per
language, and learned transition scores model language switches. Forward-backward combines both into per-word
marginals, so ambiguous words are resolved from context while real switches are still detected.

Labels are document-level only, so code-switched training sequences are synthesised by concatenating word spans.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.llm.batches import (
    to_list_array,
    positions_in_runs,
    find_run_starts,
    lengths_to_offsets,
    slice_text_batches,
)
from touchloom.llm.corpus import lookup_join, select_utf8_texts
from touchloom.llm.text import words
from touchloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 1200
SAMPLE_WORDS = 256
LEXICON_ENTRIES = 4096
MAX_LANGUAGES = 256

_SPAN_TYPE = "struct<start: int, words: int, lang: string>"
_PREDICTION_SCHEMA = (
    f"doc_id long, lang_pred string, score double, spans array<{_SPAN_TYPE}>"
)
_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_GOLDEN_MULTIPLIER = np.uint32(0x9E3779B1)
_MEAN_RUN_WORDS = 20
_CHAIN_WORDS = 32
_BATCH_WORDS = 1024
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. Its size depends only on the number of ``languages``, at 0.5 MB each.

    ``weights`` has one row per hashed feature, followed by one lexicon feature row per language. ``lists`` is a
    boolean matrix marking which languages each ``lexicon`` word belongs to.
    """

    languages: list[str]
    lexicon: pa.Array
    lists: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_words: int = SAMPLE_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of ``docs``, skipping rows with no language or no letters.

    The lexicon holds each language's most frequent words, counted over all rows. The weights are fitted on a
    bounded sample: at most ``sample_documents`` rows, balanced across languages, with ``sample_words`` consecutive
    words from a random offset in each. If there are no usable rows, the model has no languages.
    """
    labelled = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", F.make_valid_utf8("text").alias("text"))
    with scratch_scope(docs.sparkSession):
        doc_counts = materialize(
            labelled.groupBy("lang").agg(F.count("*").alias("documents"))
        )
        languages = sorted(row.lang for row in doc_counts.take(MAX_LANGUAGES + 1))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"A model can tell at most {MAX_LANGUAGES} languages apart"
            )
        lexicon = _find_frequent_words(labelled, doc_counts).collect()
        sample = _sample_by_language(
            labelled, doc_counts, sample_documents, sample_words, seed
        ).collect()

    vocab = sorted({entry.word for entry in lexicon})
    word_to_index = {word: index for index, word in enumerate(vocab)}
    membership = np.zeros((len(vocab) + 1, len(languages)), dtype=bool)
    for entry in lexicon:
        membership[word_to_index[entry.word], languages.index(entry.lang)] = True
    weights = np.zeros(
        (2**_FEATURE_BITS + len(languages), len(languages)), dtype=np.float32
    )
    model = LanguageModel(
        languages,
        pa.array(vocab, pa.string()),
        membership,
        weights,
        np.zeros((len(languages),) * 2),
    )
    if sample:
        labels = np.repeat(
            [languages.index(row.lang) for row in sample],
            [len(row.words) for row in sample],
        )
        _fit(
            model,
            pa.array([word for row in sample for word in row.words]),
            labels,
            np.random.default_rng(seed),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each word and aggregate to a document label. Predictions depend only on ``text``.

    Returns ``doc_id``; ``lang_pred``, the language with the largest expected share of the text; ``score``, that
    share; and ``spans``, the single-language runs, each with its ``start`` and number of ``words``.

    Texts that are null or have no letters are labelled ``und``, with score 0 and no spans, as are all texts if the
    model has no languages. Ties are broken by language name. Rows are scored independently, regardless of id. Other
    columns are ignored, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(**broadcast_model.value)
        # Forward-backward stores several values per word and language, so use smaller batches for more languages.
        for batch in slice_text_batches(
            batches, (8 << 20) // max(len(local_model.languages), 4)
        ):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_predict(local_model, batch["text"].cast("string")),
                }
            )

    return select_utf8_texts(docs).mapInArrow(predict, _PREDICTION_SCHEMA)


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts for concatenated sequences.

    Each step is vectorised across all sequences, so the number of steps equals the longest sequence length.
    """
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    step_indices = [
        starts[:n_active] + step for step, n_active in enumerate(active_counts)
    ]
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)

    forward = exp_emissions / exp_emissions.sum(axis=1, keepdims=True)
    predicted = np.ones_like(forward)
    for indices in step_indices[1:]:
        predicted[indices] = prior = forward[indices - 1] @ exp_transitions
        joint = prior * exp_emissions[indices]
        forward[indices] = joint / joint.sum(axis=1, keepdims=True)

    marginals = forward.copy()
    expected = np.zeros_like(exp_transitions)
    for indices in reversed(step_indices[1:]):
        backward = marginals[indices] / predicted[indices]
        prev_forward = forward[indices - 1]
        expected += prev_forward.T @ backward
        marginals[indices - 1] = prev_forward * (backward @ exp_transitions.T)
    return marginals, expected * exp_transitions


def _find_frequent_words(labelled: DataFrame, doc_counts: DataFrame) -> DataFrame:
    """Return the words with the most occurrences per document of their language.

    Words are lowercased and trimmed of punctuation first, so a task shuffles one row per word, not per variant.
    """
    tokens = labelled.withColumn("text", F.lower("text")).select(
        "lang", F.explode(words("text")).alias("word")
    )
    normalised = tokens.withColumn("word", F.btrim("word", F.lit(string.punctuation)))
    # Exclude empty words inside the aggregate, because a filter would make Spark trim every word twice.
    counts = (
        normalised.groupBy("lang", "word")
        .agg(F.count_if(F.col("word") != "").alias("uses"))
        .filter("uses > 2")
    )
    ranked = lookup_join(counts, doc_counts, ["lang"]).orderBy(
        F.expr("uses / documents").desc(), "lang", "word"
    )
    return ranked.limit(LEXICON_ENTRIES).select("lang", "word")


def _sample_by_language(
    labelled: DataFrame, doc_counts: DataFrame, max_docs: int, max_words: int, seed: int
) -> DataFrame:
    """Sample word spans, stratified by language.

    Each row gets a random rank between 0 and its language's row count, so the lowest ranks cover languages evenly.
    """
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11)
    ranked = lookup_join(labelled, doc_counts, ["lang"]).withColumn(
        "turn", sample_hash / 2**53 * F.col("documents")
    )
    candidates = ranked.filter(F.col("turn") < max_docs).withColumn(
        "words", words("text")
    )
    start = (sample_hash % F.greatest(F.size("words") - max_words + 1, F.lit(1))).cast(
        "int"
    )
    spans = candidates.select(
        "turn", "lang", F.slice("words", start + 1, max_words).alias("words")
    )
    return spans.distinct().orderBy("turn", "lang").limit(max_docs)


def _fit(
    model: LanguageModel, tokens: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Maximise the likelihood of ``labels`` given ``tokens`` with AdaGrad, updating ``model`` in place."""
    weight_sq_grads = np.ones_like(model.weights)
    transition_sq_grads = np.ones_like(model.transitions)
    lengths = np.full(_BATCH_WORDS // _CHAIN_WORDS, _CHAIN_WORDS)
    successor_indices = np.flatnonzero(positions_in_runs(lengths))
    for _ in range(_TRAINING_STEPS):
        # Read consecutive tokens, occasionally jumping to a random offset to simulate code-switching.
        jumps = (rng.random(_BATCH_WORDS) < 1 / _MEAN_RUN_WORDS) * rng.integers(
            len(labels), size=_BATCH_WORDS
        )
        batch_indices = (rng.integers(len(labels)) + np.cumsum(jumps + 1)) % len(labels)
        word_indices, features = _extract_features(model, tokens.take(batch_indices))
        scores = _compute_emission_scores(
            model, word_indices, features, len(batch_indices)
        )
        marginals, expected = forward_backward(scores, lengths, model.transitions)

        one_hot = np.eye(len(model.languages))[labels[batch_indices]]
        active_features, inverse = np.unique(features, return_inverse=True)
        gradient = np.column_stack(
            [
                np.bincount(inverse, error[word_indices])
                for error in (one_hot - marginals).T
            ]
        )
        gradient -= _WEIGHT_DECAY * model.weights[active_features]
        weight_sq_grads[active_features] += gradient**2
        model.weights[active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[active_features])
        )

        gradient = (
            one_hot[successor_indices - 1].T @ one_hot[successor_indices] - expected
        )
        transition_sq_grads += gradient**2
        model.transitions[:] += _LEARNING_RATE * gradient / np.sqrt(transition_sq_grads)


def _extract_features(
    model: LanguageModel, tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Extract n-gram, prefix, suffix and lexicon features as parallel arrays of word and weight row indices."""
    normalised = pc.utf8_trim(pc.utf8_lower(tokens), string.punctuation)
    lengths = pc.utf8_length(normalised).to_numpy()
    code_points = np.frombuffer(
        "".join(normalised.to_pylist()).encode("utf-32-le"), "<u4"
    )
    char_to_word = np.repeat(np.arange(len(normalised)), lengths)
    char_offsets = positions_in_runs(lengths)
    remaining = lengths[char_to_word] - char_offsets

    lexicon_indices = (
        pc.index_in(normalised, model.lexicon).fill_null(len(model.lexicon)).to_numpy()
    )
    matched_indices, language_indices = np.nonzero(model.lists[lexicon_indices])
    word_indices = [matched_indices]
    features = [2**_FEATURE_BITS + language_indices]
    ngram_hashes = np.zeros_like(code_points)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        ngram_hashes = (
            ngram_hashes + np.roll(code_points, 1 - size)
        ) * _GOLDEN_MULTIPLIER
        fits = remaining >= size
        is_prefix = fits & (char_offsets == 0)
        is_suffix = remaining == size
        is_ngram = fits & (size <= _MAX_NGRAM_LENGTH)
        for feature_type, mask in enumerate((is_prefix, is_suffix, is_ngram)):
            word_indices.append(char_to_word[mask])
            features.append(
                (ngram_hashes[mask] + feature_type) * _GOLDEN_MULTIPLIER
                >> (32 - _FEATURE_BITS)
            )
    return np.concatenate(word_indices), np.concatenate(features)


def _compute_emission_scores(
    model: LanguageModel, word_indices: np.ndarray, features: np.ndarray, n_words: int
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(word_indices, weights[features], n_words)
            for weights in model.weights.T
        ]
    )


def _predict(model: LanguageModel, texts: pa.Array) -> dict[str, pa.Array]:
    text_lines = pc.split_pattern(texts, "\n")
    line_words = pc.ascii_split_whitespace(text_lines.flatten())
    is_word = pc.and_(pc.not_equal(line_words.flatten(), ""), bool(model.languages))
    line_indices = line_words.value_parent_indices().filter(is_word).to_numpy()
    doc_indices = text_lines.value_parent_indices().to_numpy()[line_indices]
    encoded = line_words.flatten().filter(is_word).dictionary_encode()
    vocab = encoded.dictionary
    token_ids = encoded.indices.to_numpy()

    marginals = np.zeros((0, 1))
    if len(token_ids):
        scores = _compute_emission_scores(
            model, *_extract_features(model, vocab), len(vocab)
        )
        marginals, _ = forward_backward(
            scores[token_ids], np.bincount(line_indices), model.transitions
        )

    # Weight each word by its length. Words with no letters get zero weight.
    word_weights = pc.if_else(
        pc.match_substring_regex(vocab, r"\pL"), pc.utf8_length(vocab), 0
    ).to_numpy()[token_ids]
    doc_scores = np.column_stack(
        [
            np.bincount(doc_indices, probs * word_weights, len(texts))
            for probs in marginals.T
        ]
    )
    has_language = doc_scores.sum(axis=1) > 0
    label_names = pa.array([*model.languages, UNDETERMINED])

    labels = marginals.argmax(axis=1)
    starts = find_run_starts(doc_indices, labels)
    extents = np.array(
        [
            positions_in_runs(np.bincount(doc_indices))[starts],
            np.diff(starts, append=len(labels)),
        ],
        np.int32,
    )
    spans = pa.StructArray.from_arrays(
        [*extents, label_names.take(labels[starts])], ["start", "words", "lang"]
    )
    span_mask = has_language[doc_indices[starts]]
    return {
        "lang_pred": label_names.take(
            np.where(has_language, doc_scores.argmax(axis=1), len(model.languages))
        ),
        "score": pa.array(
            doc_scores.max(axis=1) / np.where(has_language, doc_scores.sum(axis=1), 1)
        ),
        "spans": to_list_array(
            spans.filter(span_mask),
            np.bincount(doc_indices[starts][span_mask], minlength=len(texts)),
        ),
    }
