"""Token files, BPE and packing against the tokenizers library."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from starloom.llm.bpe import Bpe, round_trip
from starloom.llm.packing import _pack_group, best_fit_decreasing, bin_bound, pack, token_pieces
from starloom.llm.token_files import read_token_files, write_token_files


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def all_ids(tokenizer_json, rows, end=()):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, *end]) for r in rows]


def test_token_files_hold_every_document_in_order(spark, odd_docs, tokenizer_file, tmp_path):
    spec = tokenizer_file("word_bpe_49k.json")
    write_token_files(odd_docs, f"file://{tmp_path}/tokens", spec, end_id=1)
    got = sorted(read_token_files(spark, f"file://{tmp_path}/tokens").collect(), key=lambda r: r.start)
    expected = all_ids(spec, odd_docs.collect(), end=[1])
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted((str(i), len(t), crc(t)) for i, t in expected)
    ids = [-(10**9) if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def test_token_files_of_an_empty_table(spark, no_docs, tokenizer_file, tmp_path):
    write_token_files(no_docs, f"{tmp_path}/tokens", tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == 0


def test_bpe_encodes_and_decodes_as_the_library_does(odd_docs, no_docs, tokenizer_file):
    spec = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(spec)
    expected = sorted(
        (str(i), len(t), hashlib.sha256(",".join(map(str, t)).encode()).hexdigest(), hashlib.sha256(tokenizer.decode(t, skip_special_tokens=False).encode()).hexdigest())
        for i, t in all_ids(spec, odd_docs.collect())
    )
    assert sorted((str(r[0]), *r[1:]) for r in round_trip(odd_docs, spec).collect()) == expected
    assert round_trip(no_docs, spec).count() == 0


def test_bpe_on_random_strings(tokenizer_file):
    spec = tokenizer_file("byte_bpe_50k.json")
    codec, tokenizer = Bpe(spec), Tokenizer.from_str(spec)
    draw = random.Random(1)
    texts = ["".join(draw.choices(" \n\t.'saeth09é日", k=60)) for _ in range(500)]
    for text, ids in zip(texts, codec.encode_batch(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def check_packed(rows, capacity):
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for items in bins.values():
        items.sort()
        assert [o for o, _ in items] == np.cumsum([0, *(n for _, n in items)])[:-1].tolist()
        assert sum(n for _, n in items) <= capacity
    return len(bins)


def test_packing_keeps_every_piece_and_wastes_little(spark, odd_docs, tokenizer_file):
    spec = tokenizer_file("word_bpe_49k.json")
    rows = pack(token_pieces(odd_docs, spec, 0, 64), 64).collect()
    expected = [
        (str(i), p, s, len(t[s : s + 64]), crc(t[s : s + 64])) for i, t in all_ids(spec, odd_docs.collect(), end=[0]) for p, s in enumerate(range(0, len(t), 64))
    ]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    assert check_packed(rows, 64) == -(-sum(r.length for r in rows) // 64)


def test_groups_exchange_documents_until_few_sequences_are_left(spark, no_docs, tokenizer_file):
    draw = np.random.default_rng(0)
    lengths = draw.integers(1, 101, 3000).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
    alone = best_fit_decreasing(np.array(lengths), 100)[0].max() + 1
    assert check_packed(pack(pieces, 100, group_pieces=200).collect(), 100) <= 1.03 * alone
    assert pack(token_pieces(no_docs, tokenizer_file("word_bpe_49k.json"), 0, 64), 64).count() == 0


def test_bounds_never_exceed_a_packing():
    draw = np.random.default_rng(2)
    for _ in range(200):
        lengths = draw.integers(1, draw.integers(2, 31), draw.integers(1, 40))
        bins, _ = best_fit_decreasing(lengths, 30)
        assert bin_bound(np.bincount(lengths, minlength=31)) <= bins.max() + 1 + 1e-9
    assert bin_bound(np.bincount([16] * 10, minlength=31)) == 10  # no two fit together
    assert bin_bound(np.bincount([11] * 10, minlength=31)) == 5  # two at most


def test_certified_groups_give_one_sequence():
    lengths = np.minimum(np.random.default_rng(1).lognormal(5.8, 1.1, 20_000).astype(int) + 1, 2047)
    packed = _pack_group(pd.DataFrame({"length": lengths}), 2048)
    assert packed["bin"].nunique() == np.ceil(bin_bound(np.bincount(lengths, minlength=2049)))
    assert packed.loc[packed["given"], "bin"].nunique() == 1
    loose = _pack_group(pd.DataFrame({"length": [6, 6, 5, 5, 4, 4] * 50}), 15)  # 100 whole bins at best by volume
    assert loose["given"].any()
