"""Memory that operators take while they go through long batches of texts. All texts are made up."""

from __future__ import annotations

import base64
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm.packing import UnitTokens
from tessera.llm.text_bytes import folded_shingle_sets, text_blocks
from tessera.llm.toxicity import BUCKET_BITS, ToxicityModel

BYTE_RANKS = "\n".join(f"{base64.b64encode(bytes([b])).decode()} {b}" for b in range(256))


@pytest.mark.parametrize("step", ["tokens", "toxicity", "shingles"])
def test_long_batches_take_little_memory(step):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 5000, 400)) for _ in range(3000)]
    batch = pa.record_batch([pa.array(texts)], ["text"])
    run = {
        "tokens": UnitTokens(BYTE_RANKS, 0).of,
        "toxicity": ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32)).scores,
        "shingles": lambda block: folded_shingle_sets(block, 5),
    }[step]
    tracemalloc.start()
    try:
        rows = 0
        for block in text_blocks([batch]):
            run(block.column("text"))
            rows += len(block)
        assert rows == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
