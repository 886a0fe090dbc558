"""Token ids against the tokenizers library, and token files against what was written."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from surveyspark.llm import bpe, huffman, token_files
from surveyspark.session import work_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_encoding_and_decoding_equal_the_library(spark, odd_docs, odd_texts, library):
    got = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in bpe.encode_decode(odd_docs).collect())
    want = Counter()
    for r in odd_docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert got == want


def test_settled_tokens_never_change(library, monkeypatch):
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.read_vocabulary(PATH)))
    assert encoder.vocabulary.lookahead < 1000
    monkeypatch.setattr(bpe, "_READ", 5)
    rng = random.Random(2)
    tokens = [t for t in (b.decode(errors="ignore") for b in encoder.vocabulary.ids) if t.isalpha()]
    for _ in range(200):
        text = "".join(rng.choice(tokens) for _ in range(60))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_digests_equal_the_library(spark, odd_docs, library):
    digest = lambda text: sha256(text.encode()).hexdigest()
    want = Counter()
    for r in odd_docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))] += 1
    assert Counter(map(tuple, bpe.token_digests(odd_docs).collect())) == want


def test_memory_does_not_grow_with_the_text(monkeypatch):
    monkeypatch.setattr(bpe, "_GROUP", 256)
    monkeypatch.setattr(bpe, "_BLOCK", 1024)
    vocabulary = bpe.Vocabulary(bpe.read_vocabulary(PATH))
    encoder, decoder = bpe.Encoder(vocabulary), bpe.Decoder(vocabulary)
    peaks = []
    for times in (40, 40, 300):
        for unit in ("some words and 12 numbers<|endoftext|> " * 40, "unbroken" * 100):
            text = unit * times
            tracemalloc.start()
            count = bpe.round_trip(encoder, decoder, text)[0]
            peaks.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            assert count > 90 * times
    assert max(peaks[4:]) < 1.2 * max(peaks[2:4]) + 20_000


def test_cuts_between_blocks_change_nothing(odd_texts, library, monkeypatch):
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.read_vocabulary(PATH)))
    texts = [t for t in odd_texts if t] + ["we'll they've it's ' 'l   'll\n\n  12 ''re x" * 5]
    for block in (4, 5, 7, 16):
        monkeypatch.setattr(bpe, "_BLOCK", block)
        for text in texts:
            assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_incomplete_characters_become_replacements():
    decoder = bpe.Decoder(bpe.Vocabulary(bpe.read_vocabulary(PATH)))
    byte = {b: i for i, b in decoder.bytes.items()}
    assert "".join(decoder.stream([[byte[b"\xc3"]], [byte[b"\xa9"]], [byte[b"\xc3"]]])) == "é�"


def test_code_is_short_and_decodes():
    rng = np.random.default_rng(4)
    for symbols in (1, 2, 3, 500, 20_000):
        ids = np.concatenate([np.minimum(rng.zipf(1.4, 30_000), symbols) - 1, np.arange(symbols)])
        used, counts = np.unique(ids, return_counts=True)
        lengths = huffman.code_lengths(counts, 17)
        share = counts / counts.sum()
        assert lengths.max() <= 17 and (0.5 ** lengths.astype(float)).sum() <= 1
        assert (share * lengths).sum() <= 1.05 - (share * np.log2(share)).sum() or symbols < 4
        sizes = np.array([0, 1, 256, 257, len(ids) - 514])
        code = huffman.Code(used, lengths)
        bits, parts, offsets = code.pack(ids, sizes)
        checks = -(-sizes // huffman.EVERY)
        starts = np.repeat(8 * (np.cumsum(parts) - parts), checks)
        left = np.concatenate([np.minimum(256, n - 256 * np.arange(c)) for n, c in zip(sizes, checks)]).astype(int)
        assert (code.unpack(bits.tobytes(), offsets + starts, left) == ids).all()


def test_files_hold_all_ids_in_order(spark, odd_docs, library):
    files = token_files.write_token_files(token_files.token_ids(odd_docs, end=7), work_dir(spark, "files"))
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    keys = [(r.doc_id is not None, r.doc_id or 0) for r in rows]
    assert keys == sorted(keys)
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows])[:-1]]
    want = Counter((r.doc_id, zlib.crc32(np.array(
        library.encode(r.text or "", add_special_tokens=False).ids + [7], "<u4"))) for r in odd_docs.collect())
    assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in rows) == want


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert bpe.encode_decode(none).collect() == []
    files = token_files.write_token_files(token_files.token_ids(none), work_dir(spark, "files"))
    assert token_files.read_token_files(files).collect() == []


def test_packed_bits_are_the_codes_one_after_another():
    rng = np.random.default_rng(5)
    ids = np.minimum(rng.zipf(1.2, 5000), 3000).astype(np.uint32)
    symbols, n = np.unique(ids, return_counts=True)
    code = huffman.Code(symbols, huffman.code_lengths(n, 17))
    counts = np.array([0, 1, 255, 256, 257, 0, 2000, 2231, 0])
    packed, sizes, offsets = code.pack(ids, counts)
    want, checks = b"", []
    for part in np.split(ids, np.cumsum(counts)[:-1]):
        bits = [format(code.code[i], f"0{code.length[i]}b") for i in part]
        checks += [sum(map(len, bits[:k])) for k in range(0, len(part), huffman.EVERY)]
        text = "".join(bits)
        text += "0" * (-len(text) % 8)
        want += int(text or "0", 2).to_bytes(len(text) // 8, "big")
    assert packed.tobytes() == want and sizes.sum() == len(want) and offsets.tolist() == checks
