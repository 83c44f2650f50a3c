"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008), using only built-in Spark functions.

Stop words tend to occur in prose rather than in menus and banners. A spot signature combines a stop word (the anchor)
with the next few content words, so a page's signature set captures its main content and ignores boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.batches import materialize
from cyclelens.llm.components import connected_components
from cyclelens.llm.stop_words import STOP_WORDS
from cyclelens.operators.skew import skew_aware_join


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlining it in a lambda would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def spot_signatures(
    text: Column, anchors: Sequence[str] = STOP_WORDS, chain: int = 2, distance: int = 1
) -> Column:
    """Return the sorted, distinct 64-bit spot signatures of a text.

    The text is lowercased and tokenised into runs of letters and digits. A signature hashes an anchor (the last one,
    if several are consecutive) and up to ``chain`` content words: the next one, then every ``distance``-th until the
    text ends. If there are no anchored signatures, as in a word list, a chain is built from every word instead.
    Null text and text without words produce no signatures.
    """
    if chain < 1 or distance < 1:
        raise ValueError("chain and distance must be positive")

    def hash_anchored_chains(words: Column, content_positions: Column) -> Column:
        def hash_chain(pos: Column, index: Column) -> Column:
            chain_words = (
                F.get(words, F.get(content_positions, index + step * distance))
                for step in range(1, chain)
            )
            follows_anchor = (
                pos - F.coalesce(F.get(content_positions, index - 1), F.lit(-1)) > 1
            )
            return F.when(
                follows_anchor,
                F.xxhash64(F.get(words, pos - 1), F.get(words, pos), *chain_words),
            )

        return F.array_except(
            F.transform(content_positions, hash_chain),
            F.array(F.lit(None).cast("long")),
        )

    def hash_unanchored_chains(words: Column) -> Column:
        steps = range(distance, (chain + 1) * distance, distance)
        chains = F.transform(
            words,
            lambda word, pos: F.xxhash64(
                word, *(F.get(words, pos + step) for step in steps)
            ),
        )
        return F.array_distinct(chains)

    def build_signatures(words: Column) -> Column:
        positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*anchors), -1).otherwise(pos)
        )
        anchored = _let(
            F.array_remove(positions, -1),
            lambda content_positions: hash_anchored_chains(words, content_positions),
        )
        return _let(
            anchored,
            lambda hashes: F.when(F.array_size(hashes) > 0, hashes).otherwise(
                hash_unanchored_chains(words)
            ),
        )

    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.sort_array(
        _let(
            F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{N}]+"), 0),
            build_signatures,
        )
    )


def fingerprint(signatures: Column) -> Column:
    """Serialise a signature set as a space-separated hex string that ``parse_signatures`` can read back."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def parse_signatures(fingerprint_text: Column) -> Column:
    """Parse a fingerprint string into an array of signatures."""

    def parse_hex(digits: Column) -> Column:
        high, low = (
            F.conv(F.substring(F.lpad(digits, 16, "0"), pos, 8), 16, 10).cast("long")
            for pos in (1, 9)
        )
        return F.shiftleft(high, 32).bitwiseOR(low)

    return F.transform(F.array_remove(F.split(fingerprint_text, " "), ""), parse_hex)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    overlap = F.array_size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(overlap, F.array_size(left) + F.array_size(right) - overlap),
        F.lit(1.0),
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket a set by size. Sets whose similarity reaches ``threshold`` fall in the same or adjacent buckets."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return F.floor(F.log(1.0001 / threshold, F.greatest(size, F.lit(1))))


def are_similar(left: Column, right: Column, threshold: float = 0.75) -> Column:
    """Check whether Jaccard similarity reaches ``threshold``, intersecting only sets that pass the length filter."""
    sizes = F.array_size(left), F.array_size(right)
    in_nearby_buckets = (
        F.abs(
            length_partition(sizes[0], threshold)
            - length_partition(sizes[1], threshold)
        )
        <= 1
    )
    is_candidate = in_nearby_buckets & (
        F.coalesce(F.try_divide(F.least(*sizes), F.greatest(*sizes)), F.lit(1.0))
        >= threshold
    )
    return F.when(is_candidate, jaccard_similarity(left, right) >= threshold).otherwise(
        False
    )


def _prefix_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Prefix-filter each matchable set, keeping enough signatures to include the rarest it shares with any match."""
    postings = sets.select(
        "doc_id",
        F.array_size("signatures").alias("size"),
        F.explode("signatures").alias("spot"),
    )
    shared = skew_aware_join(
        postings, postings.groupBy("spot").count().filter("count > 1"), ["spot"]
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "spot")))
    ranked = shared.groupBy("doc_id", "size").agg(by_frequency.alias("spots"))
    overlap_slack = F.array_size("spots") - F.ceil(
        F.col("size") * threshold - 1e-9
    ).cast("int")
    return ranked.filter(overlap_slack >= 0).select(
        "doc_id",
        "size",
        F.array_size("spots").alias("n_shared"),
        F.slice("spots.spot", 1, overlap_slack + 1).alias("rarest"),
        F.array_min("spots.spot").alias("home"),
        (F.array_size("spots") / F.col("size")).alias("shared"),
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    with_signatures = pairs.join(sets, "doc_id").join(
        sets.toDF("other_id", "others"), "other_id"
    )
    return with_signatures.filter(
        are_similar(F.col("signatures"), F.col("others"), threshold)
    ).select("doc_id", "other_id")


def _unconnected_candidates(labelled: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs with different labels that share a prefix signature and pass the positional filter.

    Taking that signature as their first in common, both sets must have enough signatures left to reach the overlap
    their sizes require (Xiao et al., WWW 2008). The filter runs on blocks of sets with the same size, signature and
    position, so pairs that fail it are never generated.
    """
    block_key = ["spot", "size", "rest"]
    postings = labelled.select("*", F.posexplode("rarest").alias("place", "spot"))
    postings = postings.selectExpr(
        "spot", "size", "n_shared - place as rest", "label", "doc_id"
    )
    blocks = postings.groupBy(*block_key).agg(
        F.expr("if(min(label) = max(label), min(label), null) as sole")
    )
    min_overlap_ratio = threshold / (1 + threshold) - 1e-9
    smaller_side = blocks.filter(F.col("rest") >= 2 * min_overlap_ratio * F.col("size"))
    smaller_side = smaller_side.toDF("spot", "other_size", "other_rest", "other_sole")
    min_bucket = length_partition(F.col("other_size"), threshold)
    block_pairs = blocks.withColumn(
        "partition", length_partition(F.col("size"), threshold)
    ).join(
        smaller_side.withColumn(
            "partition", F.explode(F.array(min_bucket, min_bucket + 1))
        ),
        ["spot", "partition"],
    )
    can_reach_overlap = F.least("rest", "other_rest") >= min_overlap_ratio * (
        F.col("size") + F.col("other_size")
    )
    candidate_blocks = block_pairs.filter(
        can_reach_overlap
        & F.expr("size >= other_size and (sole = other_sole) is not true")
    )

    other_postings = postings.toDF(
        "spot", "other_size", "other_rest", "other_label", "other_id"
    )
    labels, other_labels = (
        df.select(df.columns[:4]).distinct() for df in (postings, other_postings)
    )
    label_pairs = (
        candidate_blocks.join(labels, block_key)
        .join(other_labels, other_postings.columns[:3])
        .filter("label != other_label")
    )
    pairs = label_pairs.join(postings, postings.columns[:4]).join(
        other_postings, other_postings.columns[:4]
    )
    return (
        pairs.filter("size > other_size or doc_id > other_id")
        .select("doc_id", "other_id")
        .distinct()
    )


def group_by_spot_signatures(
    docs: DataFrame, threshold: float = 0.75, **signature_options
) -> DataFrame:
    """Group documents linked, directly or transitively, by a signature similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_signatures`` and ``group_id`` (the smallest id in the group), with no false negatives.
    Identical sets are deduplicated, and each set is first compared with its bucket's representative. Further pairs
    are generated only between different components, so the cost of a large group is linear in its size.
    Rows that share an id count as one document, using their largest set. Documents with no signatures or a null id
    match nothing. Other columns are ignored.
    """
    signatures = spot_signatures(F.col("text"), **signature_options).alias("signatures")
    by_id = docs.select(F.col("doc_id").cast("long").alias("id"), signatures).groupBy(
        "id"
    )
    largest_set = F.max(F.struct(F.array_size("signatures"), "signatures"))[
        "signatures"
    ]
    rows = materialize(by_id.agg(largest_set.alias("signatures")))
    can_match = (F.array_size("signatures") > 0) & F.col("id").isNotNull()
    rows = rows.withColumn(
        "digest",
        F.when(can_match, F.unhex(F.sha2(fingerprint(F.col("signatures")), 256))),
    )
    by_digest = rows.filter(can_match).groupBy("digest")
    distinct_sets = materialize(
        by_digest.agg(
            F.min("id").alias("doc_id"), F.any_value("signatures").alias("signatures")
        )
    )
    duplicate_edges = skew_aware_join(
        rows.select("id", "digest"),
        distinct_sets.select("digest", "doc_id"),
        ["digest"],
    ).select("id", "doc_id")

    sets = distinct_sets.select("doc_id", "signatures")
    prefixes = materialize(_prefix_signatures(sets, threshold))
    representatives = prefixes.groupBy("home").agg(
        F.max(F.struct("shared", "doc_id"))["doc_id"].alias("other_id")
    )
    seed_pairs = (
        skew_aware_join(prefixes, representatives, ["home"])
        .select("doc_id", "other_id")
        .filter("doc_id != other_id")
    )
    seed_components = connected_components(_verified(seed_pairs, sets, threshold))
    labelled = materialize(
        prefixes.join(seed_components, "doc_id", "left").withColumn(
            "label", F.coalesce("component_id", "doc_id")
        )
    )
    remaining_edges = _verified(
        _unconnected_candidates(labelled, threshold), sets, threshold
    )
    groups = connected_components(
        remaining_edges.union(seed_components).union(duplicate_edges)
    )
    sizes = rows.select(
        F.col("id").alias("doc_id"),
        F.array_size("signatures").cast("long").alias("n_signatures"),
    )
    group_id = F.coalesce("component_id", "doc_id").alias("group_id")
    return sizes.join(groups, "doc_id", "left").select(*sizes.columns, group_id)
