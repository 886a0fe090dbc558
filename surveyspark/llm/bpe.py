"""Streaming byte-pair encoding and decoding with a vocabulary in the tokenizers library's format.

Merging depends on text to the right only so far: the merge list itself bounds
how far left a later byte can change a token. The encoder reads text in chunks,
keeps that many bytes back, and emits the tokens before them in groups. The
decoder takes the groups as they come and turns token bytes into text as soon
as each character is complete. So neither needs more memory for longer texts.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.spans import slices
from surveyspark.llm.storage import open_file
from surveyspark.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# Pieces that byte-level vocabularies are merged within: contractions, words, numbers, symbols, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_BLOCK = 8192  # characters that are cut into pieces at once
_UNSURE = 3  # characters before the end of a block in which what follows can change how they are cut
_READ = 2048  # characters of a long piece that the encoder takes in at a time
_SHORT = 24  # letters of a piece whose ids are remembered
_KEPT = 200_000  # remembered pieces; each takes at most a few hundred bytes
_GROUP = 16_384  # ids that the encoder hands on at once
_PART = 1 << 20  # characters of the texts whose ids form one batch
_NEVER = 1 << 30


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes of following text that settle a token for good, whatever comes after them.

    Compare the merging of a text with that of the same text continued. They
    first differ at some symbol. The difference moves left only when that
    symbol merges with the one before it, and merges happen in the list's
    order. So one pass over the list gives how far from the old end of the text
    a difference can start with each symbol.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        moved = reach.get(right, 0) + len(left)
        reach[left + right] = max(reach.get(left + right, 0), reach.get(left, 0), moved)
        reach[left] = max(reach.get(left, 0), moved)
    return max(reach.values(), default=0)


class Vocabulary:
    """Tokens and merges of a byte-level BPE vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        merges = [(as_bytes(a), as_bytes(b)) for a, b in pairs]
        self.ranks = {m: r for r, m in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.split = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None

    def merged(self, data: bytes) -> list[bytes]:
        """Symbols left after merging the pair of lowest rank, leftmost first, until none is left."""
        symbols = [data[i:i + 1] for i in range(len(data))]
        ranks, get = self.ranks, self.ranks.get
        if len(symbols) < 40:
            order = [get(p, _NEVER) for p in zip(symbols, symbols[1:])]
            while order and (low := min(order)) < _NEVER:
                i = order.index(low)
                symbols[i] += symbols.pop(i + 1)
                del order[i]
                if i < len(order):
                    order[i] = get((symbols[i], symbols[i + 1]), _NEVER)
                if i:
                    order[i - 1] = get((symbols[i - 1], symbols[i]), _NEVER)
            return symbols
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or symbols[i] != pair[0] or symbols[j] != pair[1]:
                continue
            symbols[i], symbols[j], after[i] = pair[0] + pair[1], None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (p := (symbols[a], symbols[b])) in ranks:
                    heapq.heappush(heap, (ranks[p], a, p))
        return [s for s in symbols if s]


def _chunks(text: str, begin: int, end: int) -> Iterator[bytes]:
    """A stretch of text in UTF-8, a little at a time."""
    return (text[i:min(i + _READ, end)].encode() for i in range(begin, end, _READ))


class Encoder:
    """Text to token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.short = lru_cache(_KEPT)(lambda piece: (*self.stream([piece.encode()]),))

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Ids of one piece of text that arrives in chunks; each id is emitted once it is settled."""
        v, held = self.vocabulary, b""
        for chunk in chunks:
            held += chunk
            settled = len(held) - v.lookahead
            if settled <= 0:
                continue
            done = 0
            for symbol in v.merged(held):
                if done + len(symbol) > settled:
                    break
                done += len(symbol)
                yield v.ids[symbol]
            held = held[done:]
        yield from map(v.ids.__getitem__, v.merged(held))

    def groups(self, text: str) -> Iterator[list[int]]:
        """Ids of a text, a bounded number at a time; special tokens written out in it count as such."""
        v, ids, at = self.vocabulary, [], 0
        for special in chain(v.split.finditer(text) if v.split else (), [None]):
            stop = special.start() if special else len(text)
            while at < stop:
                pieces = PIECES.findall(text, at, min(at + _BLOCK, stop))
                unsure = 0 if at + _BLOCK < stop else _UNSURE
                while pieces and unsure < _UNSURE:
                    unsure += len(pieces.pop())
                for piece in pieces:
                    ids += self.short(piece) if len(piece) <= _SHORT else self.stream(_chunks(piece, 0, len(piece)))
                    at += len(piece)
                if not pieces:  # one piece fills the block
                    end = PIECES.match(text, at, stop).end()
                    settled = self.stream(_chunks(text, at, end))
                    while group := [*islice(settled, _GROUP)]:
                        yield ids + group
                        ids = []
                    at = end
                if len(ids) >= _GROUP:
                    yield ids
                    ids = []
            if special:
                ids.append(v.special[special[0]])
                at = special.end()
        yield ids

    def encode(self, text: str) -> array:
        """All ids of a text."""
        ids = array("i")
        for group in self.groups(text):
            ids.extend(group)
        return ids


class Decoder:
    """Token ids to text; a character comes out as soon as its last byte is in."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = vocabulary.bytes

    def stream(self, groups: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of ids that arrive in groups; bytes that form no character become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in groups:
            yield state.decode(b"".join(map(self.bytes.__getitem__, ids)))
        yield state.decode(b"", final=True)

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(self.stream([ids]))


@lru_cache(maxsize=2)
def _coders(content: str) -> tuple[Encoder, Decoder]:
    """One encoder and decoder for all batches of a Python worker."""
    vocabulary = Vocabulary(content)
    return Encoder(vocabulary), Decoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's content; by default the one in the folder that TOKENIZER_DIR names."""
    with open_file(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)) as f:
        return f.read().decode()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _coded_parts(batches, encoder: Encoder):
    """Parts of the batches, with the ids of each of their texts, also as one array."""
    for batch in batches:
        for part in slices(batch, "text", _PART):
            found = [encoder.encode(text.as_py()) for text in part.column("text")]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield part, found, pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), np.int32))


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids) of every row of ``docs``: its text's token ids.

    ``vocabulary`` is the path of a vocabulary file. A NULL text counts as
    empty and has no ids. Rows keep their doc_id as it is, repeated or NULL.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def coded(batches):
        for part, _, ids in _coded_parts(batches, _coders(content.value)[0]):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(coded, "doc_id long, ids array<int>")


def encode_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``docs``: as ``encode``, with the text that the ids decode to."""
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def coded(batches):
        encoder, decoder = _coders(content.value)
        for part, found, ids in _coded_parts(batches, encoder):
            texts = pa.array(map(decoder.decode, found), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, texts], ["doc_id", "ids", "decoded"])

    return _texts(docs).mapInArrow(coded, "doc_id long, ids array<int>, decoded string")


def round_trip(encoder: Encoder, decoder: Decoder, text: str) -> tuple[int, str, str]:
    """How many ids a text has, and SHA-256 digests of the ids (decimal, joined by commas) and of the decoded text.

    Each group of ids is decoded and digested before the next one is made, so
    nothing grows with the text.
    """
    count, ids_digest, text_digest = 0, sha256(), sha256()

    def passed():
        nonlocal count
        for ids in encoder.groups(text):
            ids_digest.update(("," * bool(count and ids) + ",".join(map(str, ids))).encode())
            count += len(ids)
            yield ids

    for decoded in decoder.stream(passed()):
        text_digest.update(decoded.encode())
    return count, ids_digest.hexdigest(), text_digest.hexdigest()


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row of ``docs``, to compare encodings of a corpus.

    NULL texts and doc_ids are treated as in ``encode``.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def coded(batches):
        coders = _coders(content.value)
        for batch in batches:
            found = [round_trip(*coders, text.as_py()) for text in batch.column("text")]
            counts, ids, texts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(coded, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token count, with digests of its ids and of the text decoded from them."""
    return token_digests(read_table(spark, tables_dir, "documents"))
