"""Small synthetic corpora and pure Python reference implementations of the corpus operators."""

import re
import string

from cyclelens.sources.tables import literal_table

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
_FUNCTION_WORDS = "the of and to in is that for with a".split()


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame from (id, text) pairs, or from texts with sequential IDs starting at 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return literal_table(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def with_clashing_columns(df, *names):
    return df.selectExpr("*", *(f"'mine' as `{name}`" for name in names))


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def random_words(rng, count):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def random_prose(rng, num_sentences):
    """Generate sentences of random words, about a third of which are function words."""

    def make_sentence():
        words = [
            rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else word
            for word in random_words(rng, 12)
        ]
        return " ".join(words[: rng.randint(6, 12)]).capitalize() + "."

    return " ".join(make_sentence() for _ in range(num_sentences))


def edited(rng, items, num_edits, replacements):
    """Return a copy of the items with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(num_edits):
        index = rng.randrange(len(items) + 1)
        items[index : index + rng.randint(0, 1)] = rng.choices(
            replacements, k=rng.randint(0, 1)
        )
    return items


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
