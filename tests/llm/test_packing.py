"""Documents packed into sequences: each token id in one place, sequences full, costs even."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from ticksmith.llm import packing


def test_pieces_fill_all_sequences_exactly():
    pick = random.Random(5)
    lengths = [0, 1, 5000, *(int(pick.lognormvariate(4, 1.2)) + 1 for _ in range(800))]
    places, taken = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in packing.assign(lengths, 1024):
        taken[document].append((start, length))
        places[sequence].append((offset, length))
    for document, n in enumerate(lengths):
        assert sum(length for _, length in taken[document]) == n
        assert all(a + length == b for (a, length), (b, _) in zip(sorted(taken[document]), sorted(taken[document])[1:]))
    sizes = []
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        sizes.append(at)
    assert sorted(sizes) == sorted(packing.sequence_sizes(sum(lengths), 1024))


def test_long_documents_are_spread_over_sequences():
    places = defaultdict(list)
    for _, _, length, sequence, _ in packing.assign([600] * 4 + [100] * 17, 1025):
        places[sequence].append(length)
    assert all(own.count(600) == 1 for own in places.values() if sum(own) == 1025)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    # Made up: odd blanks, letters of several scripts, a control string, a repeated row and missing ids.
    texts = [None, "", "  \n\n a  b \t", "It's Ñandú 日本 ½", "<|endoftext|> end", "word " * 3000, "x" * 20_000, " " * 3000, "same", "same"]
    rows = [(None if i == 3 else 7 if i > 7 else i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    got = packing.packed(docs, capacity=256, pool_tokens=2000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length <= 256
        pieces[r.doc_id].append((r.start, ids.tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    ids_of = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for i, text in enumerate(texts[:7]):
        assert [x for _, ids in sorted(pieces[None if i == 3 else i]) for x in ids] == ids_of(text)
    assert sum(len(ids) for _, ids in pieces[7]) == sum(len(ids_of(text)) for text in texts[7:])
    for own in sequences.values():
        total = sum(length for _, length in own)
        assert sorted(own)[0][0] == 0 and (total == 256 or total & (total - 1) == 0)
    assert packing.packed(docs.limit(0)).count() == 0
