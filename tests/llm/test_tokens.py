"""Stored and packed token ids compared with encoding whole texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm.packing import choose_cuts, pack_documents
from tidewater.llm.token_store import read_token_store, write_token_store

SCHEMA = "doc_id long, text string, ids int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with odd white space, case, accents, special strings, and lengths from nothing to very long."""
    rng = random.Random(8)
    odd = ["İstanbul", "ΟΔΟΣ", "été", "don't", "x y", "a b", "\x1cq", "12.5", "<|endoftext|>", "b<|startoftext|>C", "日本語", "🙂!", "end."]
    texts = [None, "", " \n ", "́ x", "word " * 9000, "unbroken" * 2000]
    texts += [rng.choice([" ", "\n", "\t "]).join(rng.choice(odd) for _ in range(rng.randint(1, 900))) for _ in range(60)]
    return [(i * 5, t, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def encoded(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}


def test_a_store_gives_back_all_ids_in_order(spark, scratch_dir, rows, encoded):
    folder = f"{scratch_dir}/tokens"
    write_token_store(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), folder)
    got = {r.doc_id: r for r in read_token_store(spark, folder).collect()}
    start = 0
    for doc_id in sorted(encoded):
        ids = [*encoded[doc_id], 1]
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        start += len(ids)
    some = read_token_store(spark, folder, [10, 50]).collect()
    assert {r.doc_id: bytes(r.ids) for r in some} == {i: bytes(got[i].ids) for i in (10, 50)}


def test_packing_keeps_every_id_once_with_little_padding(spark, rows, encoded):
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(1), window=512).collect()
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        assert p.length * 4 == len(p.ids) and p.doc_tokens == len(encoded[p.doc_id]) + 1
        documents[p.doc_id][p.start] = bytes(p.ids)
        sequences[p.sequence_id][p.offset] = p.length
    for doc_id, ids in encoded.items():
        assert np.frombuffer(b"".join(documents[doc_id][s] for s in sorted(documents[doc_id])), "<u4").tolist() == [*ids, 2]
    padded = 0
    for parts in sequences.values():
        assert sorted(parts) == [sum(parts[o] for o in parts if o < at) for at in sorted(parts)]
        length = sum(parts.values())
        assert length <= 512
        padded += 0 if length & (length - 1) == 0 else 512 - length
    assert padded < 0.04 * sum(len(ids) for ids in encoded.values())


def test_cuts_are_as_cheap_as_the_best_of_all(spark):
    rng = random.Random(2)
    for _ in range(60):
        ends = sorted(rng.sample(range(1, 900), 11))
        ends = [e for i, e in enumerate(ends) if e - ([0] + ends)[i] <= 256]
        if not ends or any(b - a > 256 for a, b in zip([0, *ends], ends)):
            continue
        costs = [rng.choice([0, 4, 64]) for _ in ends]

        def price(cuts):
            total = sum(costs[ends.index(c)] for c in cuts)
            for a, b in zip([0, *cuts], cuts):
                if b - a > 256:
                    return float("inf")
                total += 0 if b - a in (64, 128, 256) else 256 - (b - a)
            return total

        every = [[e for k, e in enumerate(ends[:-1]) if mask >> k & 1] + [ends[-1]] for mask in range(1 << len(ends) - 1)]
        assert price(choose_cuts(ends, costs, 256)) == min(map(price, every))


def test_no_documents(spark, scratch_dir):
    empty = spark.createDataFrame([], SCHEMA)
    write_token_store(empty, f"{scratch_dir}/tokens")
    assert read_token_store(spark, f"{scratch_dir}/tokens").count() == 0
    assert pack_documents(empty).count() == 0
