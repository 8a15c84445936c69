"""Test exact similarity verification when a tile's texts span multiple blocks."""

import numpy as np
import pyarrow as pa

from meterworks.llm.minmax_hash import MinMaxHash
from meterworks.llm.near_duplicates import confirm_links
from meterworks.llm.texts import blocks


def test_similarity_threshold_is_exact_across_blocks():
    hasher = MinMaxHash(shingle_words=1)
    # Synthetic number sequences: the second overlaps the first by 80%, the third by one word less.
    spans = [(0, 100_000), (0, 80_000), (20_001, 100_000), (-5, 0), (-5, 0)]
    texts = pa.array([" ".join(map(str, range(*span))) for span in spans])
    assert len(list(blocks(texts))) > 2
    constant_columns = {
        "left": True,
        "right": True,
        "band": 0,
        "signature": bytes(hasher.width),
    }
    tile = {name: [value] * len(texts) for name, value in constant_columns.items()}
    tile |= {"text": texts, "component": np.arange(len(texts))}
    assert confirm_links(hasher, pa.record_batch(tile)).to_pydict() == {
        "a": [1, 4],
        "b": [0, 3],
    }
