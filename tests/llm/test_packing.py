import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfscope.llm import binary_output, packing, tokens

TEXTS = [None, "", "One two three. Ça va été?", "end <|endoftext|> of text", "日本語 and 한국어 ͸", "a" * 3000,
         "The quick brown fox, jumps!\n\n  over it's  lazy dog\t 12345 " * 400, "same", "same", "\x85\xa0 x y"]


@pytest.fixture(scope="module")
def expected():
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f"{tokens.VOCABULARY}.json"))
    return [exact.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]


def frame(spark):
    return spark.createDataFrame([(i if i else None, t, 5) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, length int")


def test_every_id_has_one_place(spark, expected):
    places, whole = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(frame(spark), 2048).collect():
        ids = expected[r.doc_id or 0]
        assert r.doc_tokens == len(ids)
        part = np.array(ids[r.start:r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        places[r.sequence_id].append((r.offset, r.length))
        whole[r.doc_id or 0].append((r.start, r.length))
    for spans, sizes in ((places, None), (whole, expected)):
        for key, found in spans.items():
            ends = np.cumsum([0, *(n for _, n in sorted(found))])
            assert [a for a, _ in sorted(found)] == ends[:-1].tolist()
            assert ends[-1] == len(sizes[key]) if sizes else ends[-1] <= 2048
    assert len(whole) == len(TEXTS)
    assert packing.packed_documents(frame(spark).limit(0)).count() == 0


def test_matrices_give_back_all_documents(spark, expected):
    found = defaultdict(dict)
    for r in binary_output.packed_matrices(frame(spark), 512, group_bytes=5000).collect():
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 512 and r.cu_seqlens[0] == 0
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found[doc or 0][start] = ids[a:b].tolist()
        assert not ids[r.cu_seqlens[-1]:].any()
    assert {d: sum((p[s] for s in sorted(p)), []) for d, p in found.items()} == dict(enumerate(expected))
    assert binary_output.packed_matrices(frame(spark).limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_bins_equal_plain_search(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101, rng.integers(1, 300))
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    room, first_fit, best_room, best_fit = [], {}, [], []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at = next((b for b, free in enumerate(room) if free >= n), len(room))
        if at == len(room):
            room.append(100)
        first_fit[i] = (at, 100 - room[at])
        room[at] -= n
        fits = [free for free in best_room if free >= n]
        if fits:
            best_room.remove(min(fits))
        best_room.append((min(fits) if fits else 100) - n)
    assert {i: (int(b), int(o)) for i, (b, o) in enumerate(zip(bins, offsets))} == first_fit
    found = binary_output.best_fit_decreasing(lengths, 100)
    assert sorted(i for b in found for i in b) == list(range(len(lengths)))
    assert sorted(100 - int(lengths[b].sum()) for b in found) == sorted(best_room)


def test_large_ids_beside_nulls_and_repeated_rows(spark):
    ids = [(1 << 60) + 1, (1 << 60) + 3, None, 7, 7]
    docs = spark.createDataFrame([(i, "same text") for i in ids], "doc_id long, text string").coalesce(1)
    packed = packing.packed_documents(docs).collect()
    assert Counter(r.doc_id for r in packed) == Counter(ids)
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(ids)
    rows = binary_output.packed_matrices(docs).collect()
    assert Counter(i for r in rows for i in r.doc_ids) == Counter(ids)
