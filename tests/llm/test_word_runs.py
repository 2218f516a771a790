import random

import numpy as np
import pyarrow as pa
import xxhash

from loanrecon.llm import word_runs


def test_words_of_many_texts_are_hashed_as_one_by_one():
    """Invented texts with words of all lengths; together they fill several chunks."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abXYÀ9.", k=draw.choice([1, 3, 4, 7, 8, 9, 16, 31, 32, 33, 200])))
    texts = [None, "", "\n", " \n\na\x85b\r\n", *("".join(word() + draw.choice(" \t\n\v") for _ in range(draw.randrange(300))) for _ in range(200)), "end"]
    found = list(word_runs._words(pa.array(texts)))
    assert len(found) == len(texts) and sum(len((t or "").encode()) for t in texts) > 2 * word_runs.CHUNK
    for text, (hashes, starts) in zip(texts, found):
        lines = [line.split() for line in (text or "").encode().lower().split(b"\n")]
        assert hashes.tolist() == [xxhash.xxh64_intdigest(w) for words in lines for w in words]
        assert starts.tolist() == [sum(map(len, lines[:n])) for n in range(len(lines))]


def test_keys_stand_at_the_first_smallest_group_of_each_window():
    hashes = np.array([random.Random(n % 70).getrandbits(64) for n in range(400)] + [5] * 60, np.uint64)
    at, keys = word_runs._keys(hashes)
    mask, value = 2**64 - 1, []
    for n in range(len(hashes) - word_runs.GRAM + 1):
        gram = 0
        for h in hashes[n : n + word_runs.GRAM].tolist():
            gram = gram * word_runs.BASE + h & mask
        value.append((gram ^ gram >> 31) * word_runs.BASE & mask)
    windows = range(len(value) - word_runs.WINDOW + 1)
    assert at.tolist() == sorted({min(range(n, n + word_runs.WINDOW), key=lambda k: (value[k], k)) for n in windows})
    assert keys.tolist() == [(value[n] ^ value[n] >> 29) * word_runs.BASE & mask for n in at.tolist()]
