"""Packing: every token is placed once, and packed documents can be put together again."""

import json
import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from motionlab.llm.packing import pack_best_fit, pack_by_combinations, packed_matrices, packed_pieces, write_matrices
from motionlab.llm.tokens import END_ID, encoder, vocabulary

TEXTS = ["The cat's hat", None, "", "  \n", "Übergröße naïve 12 ½ ½", "ΣΑΣ é İ", "a <|endoftext|> b", "word " * 9000, "The cat's hat", "it's!'s --'re 3rd", "'s's'll'lx'v '", "we've''d_'t9'M \n'", "“quoted”\0", "x" * 5000]


def expected(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def test_encoder_equals_the_tokenizer():
    assert [x.tolist() for x in encoder(vocabulary())([t or "" for t in TEXTS])] == [expected(t) for t in TEXTS]


@pytest.mark.parametrize("pack", [pack_best_fit, pack_by_combinations])
def test_every_token_is_placed_once(pack):
    lengths = [random.Random(3).choice([1, 7, 57, 64, 71, 100, 128, 300]) for _ in range(500)] + [1, 64, 129]
    tokens, places = set(), set()
    for doc, start, length, sequence, offset in pack(lengths, 128):
        tokens |= {(doc, start + k) for k in range(length)}
        places |= {(sequence, offset + k) for k in range(length)}
        assert length and offset + length <= 128
    assert tokens == {(d, k) for d, n in enumerate(lengths) for k in range(n)} and len(places) == len(tokens)
    last = {}
    for sequence, offset in places:
        last[sequence] = max(last.get(sequence, 0), offset + 1)
    assert sum(last.values()) == len(places)
    if pack is pack_by_combinations:
        assert all(n & (n - 1) == 0 for n in last.values())


def test_solved_combinations_fill_most_sequences():
    own = random.Random(8)
    lengths = [int(own.lognormvariate(6, 1)) + 1 for _ in range(4000)]
    pieces = pack_by_combinations(lengths)
    uncut = {}
    for doc, _, length, sequence, _ in pieces:
        uncut[sequence] = uncut.get(sequence, 0) + (length == lengths[doc]) * length
    # A solved sequence holds whole documents but for the gap below its classes' bounds.
    assert sum(n > 3000 for n in uncut.values()) > len(uncut) / 2
    assert max(p[3] for p in pieces) + 1 <= sum(lengths) / 4096 + 12


def test_written_matrices_can_be_read_back(spark, scratch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = {}
    for row in write_matrices(docs, f"{scratch}/packed").collect():
        ids = np.frombuffer(row.token_ids, "<u2").tolist()
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.segments, row.segments[1:]):
            found.setdefault(doc, {})[start] = ids[a:b]
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in found.items()} == {d: expected(t) for d, t in enumerate(TEXTS)}


def test_ids_beyond_16_bits_are_refused(spark, scratch):
    large = json.loads(vocabulary())
    large["model"]["vocab"]["made-up-word"] = 70_000
    with open(f"{scratch}/large.json", "w", encoding="utf-8") as f:
        json.dump(large, f)
    with pytest.raises(ValueError):
        packed_matrices(spark.createDataFrame([(1, "a")], "doc_id long, text string"), f"{scratch}/large.json")


def test_pieces_and_matrices_hold_all_documents(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    found = {}
    for row in packed_pieces(docs).collect():
        assert crc32(row.token_ids) == row.ids_crc32 and row.doc_tokens == len(expected(TEXTS[row.doc_id]))
        found.setdefault(row.doc_id, {})[row.start] = np.frombuffer(row.token_ids, "<u4").tolist()
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in found.items()} == {d: expected(t) for d, t in enumerate(TEXTS)}
    found = {}
    for row in packed_matrices(docs).collect():
        ids, positions = (np.frombuffer(x, "<u2").tolist() for x in (row.token_ids, row.position_ids))
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.segments, row.segments[1:]):
            found.setdefault(doc, {})[start] = ids[a:b]
            assert positions[a:b] == list(range(b - a))
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in found.items()} == {d: expected(t) for d, t in enumerate(TEXTS)}
    assert packed_pieces(docs.limit(0)).count() == packed_matrices(docs.limit(0)).count() == 0
