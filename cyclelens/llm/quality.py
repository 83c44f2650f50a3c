"""A document quality classifier trained with weak supervision instead of manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates each function's
accuracy from their agreement, which converts a document's votes into the probability that it is good. These soft
labels train a linear scorer on hashed features, which can also score texts on which every function abstains.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.batches import (
    Batches,
    rows_to_batches,
    to_binary_array,
    flatten_bytes,
    map_arrow_batches,
    pieces,
    run_bounds,
    with_text_columns,
)
from cyclelens.llm.heuristics import (
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    WordProfile,
    apply_labelling_functions,
    hash_words,
)
from cyclelens.llm.jaccard_join import jaccard_components
from cyclelens.llm.words import HashIndex, Words, mix64
from cyclelens.operators.skew import can_broadcast, skew_aware_join
from cyclelens.sources.storage import checkpoint

# There are at most 2 ** len(labellers) vote patterns, so this bounds the data collected to the driver.
MAX_LABELLING_FUNCTIONS = 18
_FEATURE_BITS = 16
_MEASURE_STEPS, _VOTES_TO_CONVINCE = 20, 2
# Accuracy prior: each labelling function starts with pseudo-counts of 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_EXAMPLES_PER_TASK = 2500
_GRADIENT_STEPS, _PENALTY = 150, 1e-4
_WEIGHTS_SCHEMA = pa.schema({"slot": pa.int64(), "weight": pa.float64()})
_SHORTEST_STEM, _LONGEST_STEM = 4, 12
_LANGUAGE_RATIO = 20
# Log-likelihood ratio threshold; fewer than one in 20,000 non-toxic words reaches it by chance.
_MIN_EVIDENCE = 10


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each labelling function (Ratner et al., NeurIPS 2016).

    The class prior is fixed at 50/50. With a learned prior, functions that only ever vote for one class would allow
    a degenerate fit in which every document is good and every negative vote is wrong.
    """

    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
    ) -> LabelModel:
        """Estimate the accuracies from distinct vote patterns and their counts."""
        model = cls(np.full(patterns.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
        while True:
            p_good = model.posterior(patterns)
            n_correct = (counts * p_good) @ (patterns > 0) + (counts * (1 - p_good)) @ (
                patterns < 0
            )
            prev_model = model
            model = cls(
                (n_correct + _PRIOR_RIGHT) / (counts @ (patterns != 0) + _PRIOR_VOTES)
            )
            if abs(model.accuracies - prev_model.accuracies).max() < tolerance:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        return _sigmoid(votes @ np.log(self.accuracies / (1 - self.accuracies)))


def _extract_features(
    profile: WordProfile, labellers: Sequence[LabellingFunction]
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return the labellers' votes and the hashed features as sparse (row, slot, value) arrays.

    Features are the frequencies of words and of their three-letter prefixes and suffixes, plus an indicator for each
    threshold a metric reaches. Positive and negative vote counts are metrics too, which helps the scorer generalise to
    kinds of low-quality text not seen in training. Every text reaches threshold 0, which serves as the intercept.
    """
    metrics = profile.measures()
    votes = apply_labelling_functions(labellers, metrics, profile.n_words)
    vote_scores = (
        (votes == label).sum(axis=1) / _VOTES_TO_CONVINCE for label in (GOOD, BAD)
    )
    metric_matrix = np.column_stack(
        [*metrics.values(), *vote_scores, np.log2(profile.n_words + 1) / _MEASURE_STEPS]
    )
    indicators = metric_matrix[:, :, None] * _MEASURE_STEPS >= np.arange(_MEASURE_STEPS)
    bin_rows, bins = np.nonzero(indicators.reshape(len(metric_matrix), -1))
    features = [
        (
            bin_rows,
            (mix64(bins.astype(np.uint64) + 1) >> 64 - _FEATURE_BITS).view(np.int64),
            np.ones(len(bins)),
        )
    ]
    for rows, hashes, counts in map(profile.tally, (profile.bare, *profile.edges())):
        features.append(
            (rows, hashes >> 32 - _FEATURE_BITS, counts / profile.n_words[rows])
        )
    return votes, tuple(map(np.concatenate, zip(*features)))


def _fit_label_model(
    texts: DataFrame, labellers: Sequence[LabellingFunction]
) -> tuple[LabelModel, int]:
    """Fit the label model on all texts with at least one word. Return the model and the number of those texts."""
    schema = pa.schema({"votes": pa.binary(), "count": pa.int64()})

    def count_patterns(batches: Batches) -> Batches:
        pattern_counts = Counter()
        for chunk in pieces(batches):
            profile = WordProfile(chunk["text"])
            pattern_counts.update(
                map(
                    bytes,
                    apply_labelling_functions(
                        labellers, profile.measures(), profile.n_words
                    )[profile.n_words > 0],
                )
            )
        return rows_to_batches(pattern_counts.items(), schema)

    pattern_rows = sorted(
        map_arrow_batches(texts, count_patterns, schema)
        .groupBy("votes")
        .sum("count")
        .collect()
    )
    patterns = np.frombuffer(
        b"".join(votes for votes, _ in pattern_rows), np.int8
    ).reshape(-1, len(labellers))
    counts = np.array([count for _, count in pattern_rows], float)
    return LabelModel.fit(patterns, counts), int(counts.sum())


def _fit_scorer(
    labellers: Sequence[LabellingFunction], labels: LabelModel, batches: Batches
) -> Batches:
    """Fit a logistic regression to the soft labels of one partition's texts, using accelerated gradient descent."""
    features, targets = [], np.zeros(0)
    for chunk in pieces(batches):
        votes, (rows, slots, values) = _extract_features(
            WordProfile(chunk["text"]), labellers
        )
        features.append((rows + len(targets), slots, values))
        targets = np.append(targets, labels.posterior(votes))
    if not features:
        return
    rows, slots, values = map(np.concatenate, zip(*features))
    lipschitz_bound = values @ values / len(targets) / 4 + _PENALTY
    weights = lookahead = np.zeros(1 << _FEATURE_BITS)
    for step in range(_GRADIENT_STEPS):
        errors = _sigmoid(np.bincount(rows, lookahead[slots] * values)) - targets
        gradient = (
            np.bincount(slots, errors[rows] * values, len(weights)) / len(targets)
            + _PENALTY * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / lipschitz_bound
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    yield pa.record_batch([np.arange(len(weights)), weights], _WEIGHTS_SCHEMA)


@dataclass(frozen=True)
class Blocklist:
    """Lowercase toxic terms: words blocked in all languages (``everywhere``), and per-language ``words`` and ``stems``.

    Non-toxic words can share a prefix with toxic ones, so long texts contain a few false positives. Each stem therefore
    has a minimum rate (occurrences per distinct word in the text) below which it is ignored. Listed words always count.
    """

    everywhere: Sequence[str] = ()
    words: Mapping[str, Sequence[str]] = field(default_factory=dict)
    stems: Mapping[str, Mapping[str, float]] = field(default_factory=dict)

    def __contains__(self, word: str) -> bool:
        return any(
            word in word_list for word_list in (self.everywhere, *self.words.values())
        )

    def count(self, texts: pa.StringArray, langs: pa.Array) -> np.ndarray:
        """Count the blocked alphabetic tokens in each text. Texts without a language are checked against all lists."""
        if not (len(self.everywhere) or self.words or self.stems):
            return np.zeros(len(texts), np.int64)
        tokens, row_ids = _letter_runs(texts)
        encoded = tokens.dictionary_encode()
        vocab = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        pairs = np.sort(row_ids << 32 | token_ids)
        n_distinct_words = np.bincount(
            pairs[run_bounds(pairs)[:-1]] >> 32, minlength=len(texts)
        )
        is_candidate = self._may_block(vocab)
        positions = np.flatnonzero(is_candidate[token_ids])
        vocab = vocab.filter(is_candidate)
        token_ids = np.cumsum(is_candidate)[token_ids[positions]] - 1
        row_ids = row_ids[positions]
        langs = langs.cast(pa.string()).fill_null("")
        is_blocked = _places(vocab, self.everywhere)[token_ids] >= 0
        for lang in self.words.keys() | self.stems.keys():
            lang_mask = (_places(langs, [lang, ""]) >= 0)[row_ids]
            is_blocked |= (
                lang_mask & (_places(vocab, self.words.get(lang, ())) >= 0)[token_ids]
            )
            stems = self.stems.get(lang, {})
            min_rates = np.array(list(stems.values()))
            for stem_length in set(map(len, stems)):
                stem_ids = _places(
                    pc.utf8_slice_codeunits(vocab, 0, stem_length), stems
                )[token_ids]
                matches = np.flatnonzero(lang_mask & (stem_ids >= 0))
                rows = row_ids[matches]
                matched_stems = stem_ids[matches]
                _, inverse, counts = np.unique(
                    rows * len(stems) + matched_stems,
                    return_inverse=True,
                    return_counts=True,
                )
                is_blocked[matches] |= (
                    counts[inverse] >= min_rates[matched_stems] * n_distinct_words[rows]
                )
        return np.bincount(row_ids[is_blocked], minlength=len(texts))

    def _may_block(self, vocab: pa.StringArray) -> np.ndarray:
        """Return a prefilter mask of words that are on any list or share a stem's prefix. No other word can match."""
        stems = list(chain(*self.stems.values()))
        min_length = min(map(len, stems), default=0)
        prefix_ids = _places(
            pc.utf8_slice_codeunits(vocab, 0, min_length),
            {stem[:min_length] for stem in stems},
        )
        return (prefix_ids >= 0) | (
            _places(vocab, chain(self.everywhere, *self.words.values())) >= 0
        )


def _letter_runs(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split the texts into lowercase alphabetic tokens. Return the tokens and the row index of each."""
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL]+", " ")
    )
    is_letter = (data > 127) | (data - np.uint8(ord("a")) < 26)
    tokens = Words.of(
        to_binary_array(np.where(is_letter, data, np.uint8(ord(" "))), offsets)
    )
    return (
        to_binary_array(
            data[is_letter], np.append(0, np.cumsum(tokens.ends - tokens.starts))
        ).view(pa.string()),
        tokens.owners(),
    )


def _places(values: pa.StringArray, value_set: Iterable[str]) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return (
        pc.index_in(values, pa.array(list(value_set), values.type))
        .fill_null(-1)
        .to_numpy()
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Labelling functions, their fitted label model, and the linear scorer trained on its soft labels."""

    labellers: Sequence[LabellingFunction]
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_examples: int = 20_000,
    ) -> QualityClassifier:
        """Fit the label model on all documents and the scorer on a sample of up to roughly ``max_examples``.

        Sampling is by row hash, so it does not depend on the partitioning. Each task fits a model on its partition
        of the sample, and the weights are averaged. If no text contains a word, all weights are 0.
        """
        if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"there must be between 1 and {MAX_LABELLING_FUNCTIONS} labellers"
            )
        label_model, n_texts = _fit_label_model(docs.select("text"), labellers)
        n_tasks = max(1, -(-min(n_texts, max_examples) // _EXAMPLES_PER_TASK))
        hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), max(n_texts, 1))
        sampled = docs.filter((hash_bucket < max_examples) & F.col("text").rlike(r"\S"))
        partitioned = sampled.select(
            "text", (hash_bucket % n_tasks).cast("int").alias("task")
        ).repartitionById(n_tasks, "task")
        partition_weights = map_arrow_batches(
            partitioned, partial(_fit_scorer, labellers, label_model), _WEIGHTS_SCHEMA
        )
        mean_weights = (
            partition_weights.groupBy("slot")
            .agg(F.avg("weight").alias("weight"))
            .toArrow()
        )
        weights = np.zeros(1 << _FEATURE_BITS)
        weights[mean_weights["slot"].to_numpy()] = mean_weights["weight"].to_numpy()
        return cls(labellers, label_model, weights)

    def apply(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        blocklist: Blocklist | Sequence[str] = (),
        max_blocked: int = 1,
    ) -> DataFrame:
        """Add ``quality_score`` (0 to 1), ``n_blocked`` (occurrences of blocklisted words) and ``keep``.

        A document is kept if it scores at least ``threshold`` and has at most ``max_blocked`` blocked words, since
        toxic text can still be well written. The ``lang`` column, if present, selects which part of the blocklist
        applies; a plain word list applies to every language. Null texts and texts without words score 0. Each text,
        however long, is held in one task's memory in full.
        """
        weights, labellers = self.weights, self.labellers
        blocked_terms = (
            blocklist if isinstance(blocklist, Blocklist) else Blocklist(blocklist)
        )
        # Entries with digits or hyphens never match alphabetic tokens, so match them on whitespace-delimited words.
        non_alpha_hashes = hash_words(
            [word for word in blocked_terms.everywhere if not word.isalpha()]
        )

        def make_scorer() -> Callable:
            index = HashIndex(non_alpha_hashes)

            def score_batch(
                texts: pa.StringArray, langs: pa.Array | None = None
            ) -> list[np.ndarray]:
                profile = WordProfile(texts)
                _, (rows, slots, values) = _extract_features(profile, labellers)
                logits = np.bincount(rows, weights[slots] * values, len(texts))
                scores = np.where(profile.n_words > 0, _sigmoid(logits), 0.0)
                n_blocked = np.bincount(
                    profile.owners[index.find(profile.bare)[0]], minlength=len(texts)
                )
                n_blocked += blocked_terms.count(
                    texts, pa.nulls(len(texts)) if langs is None else langs
                )
                return [
                    scores,
                    n_blocked,
                    (scores >= threshold) & (n_blocked <= max_blocked),
                ]

            return score_batch

        output_schema = pa.schema(
            {"quality_score": pa.float64(), "n_blocked": pa.int64(), "keep": pa.bool_()}
        )
        return with_text_columns(
            docs, make_scorer, output_schema, language_column(docs)
        )


def language_column(docs: DataFrame) -> list[str]:
    """Return ``["lang"]`` if ``docs`` has that column, otherwise an empty list."""
    return ["lang"] if "lang" in docs.columns else []


def _count_labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the toxic and clean texts containing each word, per language. The empty word's counts are the text totals.

    ``first`` and ``last`` are the minimum and maximum ids of the toxic texts. Near-duplicates are counted once.
    """
    doc_labels = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy(
        F.expr("bigint(doc_id) as doc_id")
    )
    doc_labels = doc_labels.agg(F.max("toxic").alias("toxic"))
    lang = F.expr(
        "coalesce(string(lang), '')" if language_column(docs) else "''"
    ).alias("lang")
    texts = skew_aware_join(
        docs.select(F.col("doc_id").cast("long"), "text", lang), doc_labels, ["doc_id"]
    )
    words = F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), 0
        )
    )
    clustered = skew_aware_join(
        texts,
        jaccard_components(texts).filter("doc_id != component_id"),
        ["doc_id"],
        "left",
    )
    canonical_id = F.coalesce("component_id", "doc_id").alias("original")
    deduped = clustered.groupBy("lang", "toxic", canonical_id).agg(
        F.max("text").alias("text")
    )
    doc_words = deduped.select(
        "lang", "toxic", "original", F.explode(F.array_append(words, "")).alias("word")
    )
    return doc_words.groupBy("lang", "word").agg(
        F.expr("count_if(toxic = 1) as in_toxic"),
        F.expr("count_if(toxic = 0) as in_clean"),
        F.expr("min(if(toxic = 1, original, null)) as first"),
        F.expr("max(if(toxic = 1, original, null)) as last"),
    )


def _count_stems(counts: DataFrame) -> DataFrame:
    """Sum word counts by stem, defined as the longest common prefix of distinct words from different toxic texts."""
    stems = counts.selectExpr(
        "*", f"explode(sequence({_SHORTEST_STEM}, {_LONGEST_STEM})) as letters"
    )
    stems = stems.filter("letters <= length(word)").withColumn(
        "stem", F.expr("left(word, letters)")
    )
    toxic_stems = stems.filter("in_toxic > 0").withColumn(
        "next", F.expr("substr(word, letters + 1, 1)")
    )
    stem_flags = toxic_stems.groupBy("lang", "stem").agg(
        F.expr(
            "min(first) < max(last) and min(ascii(next)) < max(ascii(next)) as is_shared"
        )
    )
    stems = skew_aware_join(
        stems, stem_flags.filter("is_shared"), ["lang", "stem"], "left_semi"
    )
    return stems.groupBy("lang", F.col("stem").alias("word")).agg(*_class_sums())


def _class_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("in_toxic", "in_clean")]


def _select_toxic_terms_by_language(counts: DataFrame) -> DataFrame:
    """Select words and stems overrepresented in each language's toxic texts, with ``is_stem`` and ``min_share``."""
    totals = counts.groupBy("lang").agg(
        F.expr("sum(if(word = '', in_toxic, 0)) as toxic_texts"),
        F.expr("sum(if(word = '', 0, in_toxic)) as toxic_words"),
        F.expr("sum(if(word = '', 0, in_clean)) as clean_words"),
    )
    words = (
        counts.filter("word != ''")
        .drop("first", "last")
        .withColumn("is_stem", F.lit(False))
    )
    terms = words.unionByName(_count_stems(counts).withColumn("is_stem", F.lit(True)))
    scored = skew_aware_join(terms.filter("in_toxic > 1"), totals, ["lang"]).selectExpr(
        "*",
        "try_divide(in_toxic, toxic_words) as toxic_rate",
        "try_divide(in_clean, clean_words) as clean_rate",
        "try_divide(in_toxic + in_clean, toxic_words + clean_words) as rate",
        "in_toxic * ln(toxic_rate / rate) + if(in_clean > 0, in_clean * ln(clean_rate / rate), 0) as evidence",
        # The logarithmic mean of two Poisson rates is the decision boundary: above it, the higher rate is more likely.
        "coalesce(try_divide(toxic_rate - clean_rate, ln(toxic_rate) - ln(clean_rate)), 0) as min_share",
    )
    frequent = scored.filter("in_toxic >= toxic_texts / 300")
    return frequent.filter(
        f"toxic_rate >= {_LANGUAGE_RATIO} * clean_rate and evidence >= {_MIN_EVIDENCE}"
    )


def learn_blocklist(
    docs: DataFrame, labels: DataFrame, *, min_texts: int = 5
) -> Blocklist:
    """Learn a blocklist of the words and stems that distinguish documents labelled ``toxic`` (1) from clean ones (0).

    A word is blocked in all languages if it occurs in at least ``min_texts`` toxic texts and at least 1 in 300 of them,
    and is at least 200 times as frequent there as in clean texts. Low-resource languages rarely meet these thresholds,
    so each ``lang`` is also evaluated separately, requiring a statistically significant ratio of at least 20. With few
    labels, each inflected form of a word appears only once or twice, so the same test is also applied to stems.

    Near-duplicates with the same label (by the default Jaccard join settings) count once; otherwise every rare word in
    a heavily duplicated text would be blocked. All other labels are used. Rows with a null id or label are dropped, a
    document with several labels is toxic if any of them is, and texts without a language form one group. The blocklist
    is empty unless both classes are present. Raises ``ValueError`` if it is too large to broadcast.
    """
    counts = checkpoint(_count_labelled_words(docs, labels))
    n_toxic, n_clean = counts.filter("word = ''").agg(*_class_sums()).first()
    if not (n_toxic and n_clean):
        return Blocklist()
    global_counts = counts.filter("word != ''").groupBy("word").agg(*_class_sums())
    global_terms = global_counts.filter(
        F.col("in_toxic") >= max(min_texts, n_toxic / 300)
    )
    global_terms = global_terms.filter(
        F.col("in_toxic") / n_toxic >= 200 * F.col("in_clean") / n_clean
    )
    language_terms = _select_toxic_terms_by_language(counts).select(
        "word", "lang", "is_stem", "min_share"
    )
    entries = checkpoint(
        language_terms.unionByName(
            global_terms.select("word"), allowMissingColumns=True
        )
    )
    if not can_broadcast(entries):
        raise ValueError(
            "the blocklist exceeds spark.cyclelens.maxBroadcastBytes; is lang really a language?"
        )
    global_words, words, stems = [], {}, {}
    for row in sorted(entries.collect(), key=lambda row: row.word):
        if row.lang is None:
            global_words.append(row.word)
        elif row.is_stem:
            stems.setdefault(row.lang, {})[row.word] = row.min_share
        else:
            words.setdefault(row.lang, []).append(row.word)
    return Blocklist(global_words, words, stems)
