import tracemalloc

import numpy as np
import pyarrow as pa

from edgetally.llm import textbytes


def test_words_are_hashed_in_little_memory():
    # Made-up text: short words, and one longer than a group of words.
    words = [f"w{i}" for i in range(300_000)] + ["x" * 100_000, "w7"]
    column = pa.array([" ".join(words)])
    tracemalloc.start()
    hashes, _ = textbytes.words_of(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * column.nbytes
    alone = np.concatenate([textbytes.words_of(pa.array([words[i]]))[0] for i in (0, 7, 150_000, -2, -1)])
    assert (hashes[[0, 7, 150_000, -2, -1]] == alone).all() and len(np.unique(hashes)) == len(words) - 1
