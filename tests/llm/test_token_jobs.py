"""Counts, files and packed sequences hold exactly the ids that the library gives."""

from __future__ import annotations

import gc
import io
import random
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from rows import ODD_IDS, ODD_TEXTS, documents
from tokenizers import Tokenizer

from tidemark.llm import packing, token_counts, token_files, tokens
from tidemark.session import run_folder

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def plain_ids(path, texts):
    library = Tokenizer.from_file(str(path))
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_ids_equal_the_librarys(vocabularies, name):
    draw = random.Random(1)
    texts = ODD_TEXTS + ["".join(draw.choices("ab'sé.,!? \n\tA1", k=40)) for _ in range(300)]
    texts += ["TÜRK DİLİ, tarih.", *("".join(draw.choices("abİIı.,!? \n", k=20)) for _ in range(300))]
    encoder = tokens.encoder(tokens.read_vocabulary(str(vocabularies / name)))
    column = pa.array(texts)
    want = plain_ids(vocabularies / name, texts)
    assert [x.tolist() for x in encoder.encode(column)] == want
    assert encoder.count(column).tolist() == [len(x) for x in want]


def test_a_worker_keeps_the_words_of_one_vocabulary(vocabularies):
    texts = [tokens.read_vocabulary(str(vocabularies / name)) for name in (BYTES, WORDS)]
    first = weakref.ref(tokens.encoder(texts[0]))
    assert tokens.encoder(texts[0]) is first()
    tokens.encoder(texts[1])
    gc.collect()
    assert first() is None


def test_new_words_go_to_the_library_in_parts(vocabularies):
    class Library:
        def __init__(self, real):
            self.real, self.sizes = real, []

        def encode(self, words, **options):
            self.sizes.append(len(words))
            return self.real.encode(words, **options)

    encoder = tokens.TextEncoder(tokens.read_vocabulary(f"{vocabularies}/word_bpe_49k.json"))
    text = " ".join(f"w{i}" for i in range(25_000))
    want = encoder.library.encode(text, add_special_tokens=False).ids
    encoder.library = Library(encoder.library)
    assert [ids.tolist() for ids in encoder.encode(pa.array([text]))] == [want]
    assert max(encoder.library.sizes) <= 10_000 and sum(encoder.library.sizes) == 25_000


def test_counts_come_from_the_cache_the_second_time(spark, vocabularies):
    rows = documents(spark, ODD_TEXTS, ODD_IDS)
    cache = run_folder(spark, "test-cache")
    path = str(vocabularies / BYTES)
    want = sorted((len((t or "").encode()), len(i)) for t, i in
                  zip(ODD_TEXTS, plain_ids(path, ODD_TEXTS)))
    for _ in range(2):
        got = token_counts.count_tokens(rows, path, cache, limit=10).collect()
        assert sorted((r.n_bytes, r.n_tokens) for r in got) == want
        assert all(r.over_limit == (r.n_tokens > 10) for r in got)
        assert spark.read.parquet(cache).count() == len({t or "" for t in ODD_TEXTS})


def test_token_files_give_back_every_document(spark, vocabularies):
    path = str(vocabularies / BYTES)
    rows = documents(spark, ODD_TEXTS, ODD_IDS)
    files = token_files.write_token_files(rows, path, run_folder(spark, "test-files"), end_id=0)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    known = dict(zip(ODD_IDS, plain_ids(path, ODD_TEXTS)))
    assert [r.doc_id for r in got] == sorted(known, key=lambda i: (i is not None, i))
    start = 0
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == known[r.doc_id] + [0]
        assert r.start == start
        start += r.n_tokens
    few = token_files.read_token_files(files, [12, 4]).collect()
    assert {r.doc_id: r.start for r in few} == {r.doc_id: r.start for r in got if r.doc_id in (4, 12)}


def test_a_damaged_frame_is_noticed():
    file = io.BytesIO()
    writer = token_files.TokenFileWriter(file)
    for i in range(3):
        writer.add(i, np.arange(50, dtype=np.uint32) + i)
    writer.close()
    content = bytearray(file.getvalue())
    content[writer.entries[0][0] + 12] ^= 1
    damaged = token_files.TokenFile(io.BytesIO(bytes(content)))
    assert np.frombuffer(damaged.content(2), "<u4")[0] == 2
    with pytest.raises(Exception):
        damaged.content(1)


def check_places(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def first_fit(lengths, capacity):
    """Sequences that first-fit decreasing needs, one piece at a time."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        for i, gap in enumerate(gaps):
            if gap >= length:
                gaps[i] -= length
                break
        else:
            gaps.append(capacity - length)
    return len(gaps)


def test_packing_is_gapless_and_tight(spark):
    draw = random.Random(2)
    lengths = [draw.choice([draw.randint(1, 100), 100, 34, 33, 60, 40, 7]) for _ in range(900)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = packing.pack(pieces, 100).collect()
    assert sorted(r.doc_id for r in packed) == list(range(900))
    assert check_places(packed, 100) <= first_fit(lengths, 100)


def test_ranks_are_unique_within_split_lengths(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 10)
    pieces = spark.range(200).selectExpr("id doc_id", "30L length")
    assert check_places(packing.pack(pieces, 100).collect(), 100) == 67


def test_packed_documents_keep_their_ids(spark, vocabularies):
    path = str(vocabularies / WORDS)
    pieces = packing.cut_documents(documents(spark, ODD_TEXTS, ODD_IDS), path, 1, 64, keep_ids=True)
    packed = packing.pack(pieces, 64)
    want = {i: x + [1] for i, x in zip(ODD_IDS, plain_ids(path, ODD_TEXTS))}
    got = {}
    rows = packed.collect()
    check_places(rows, 64)
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.ids_crc32 == zlib.crc32(r.ids)
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == want
    joined = packing.join_sequences(packed).collect()
    assert sum(len(r.ids) for r in joined) == 4 * sum(map(len, want.values()))


def test_no_documents(spark, vocabularies):
    none = documents(spark, ["x"]).where("false")
    path = str(vocabularies / BYTES)
    assert token_counts.count_tokens(none, path, run_folder(spark, "test-cache")).count() == 0
    files = token_files.write_token_files(none, path, run_folder(spark, "test-files"), 0)
    assert token_files.read_token_files(files).count() == 0
    assert packing.pack(packing.cut_documents(none, path, 1, 64), 64).count() == 0
