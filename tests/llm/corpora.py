"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, label int"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "_metadata _salt band block component component_id content copies fingerprint folder host key "
    "kept label left n_rows node place repeat row score segment size term ticket tile weight a.b"
).split()


def generate_text(n_words: int, seed: int, vocab_size: int = 5000) -> str:
    """Generate ``n_words`` synthetic words, grouped into eight-word sentences."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu".split()
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    )


def make_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}
