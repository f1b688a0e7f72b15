"""SentencePiece models on the tokenizers library.

The model file (a protocol buffer) is parsed here and rebuilt as a tokenizer:
normaliser, space marker, piece scores or merges, and byte fallback. Pieces never
run on into the next word, so each different word of a block is encoded once.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from linkpulse.llm.blocks import Block, block_ids, map_docs
from linkpulse.sources.tables import read_table

MARK = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM = 1
MOST_KEPT = 400_000  # words that a worker remembers
LONGEST_KEPT = 64    # characters: longer ones seldom return, and would fill the memory


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer message."""
    at = 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, data[at:at + size]
        at += size


class WordMemory:
    """Token ids of words, each kept without the mark (``lead``) in front of it."""

    def __init__(self, model, lead: str):
        self.model, self.lead = model, lead
        self.known: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(self.lead + word.replace(" ", MARK))]).tobytes()

    def ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit numbers."""
        if len(self.known) > MOST_KEPT:
            self.known.clear()
        found = list(map(self.known.get, words))
        for i, word in enumerate(words):
            if found[i] is None:
                found[i] = self._encode(word)
                if len(word) <= LONGEST_KEPT:
                    self.known[word] = found[i]
        return found


class PieceTokenizer:
    """Encodes and decodes texts like the SentencePiece model in ``path``."""

    def __init__(self, path: str):
        from tokenizers import Regex, models, normalizers
        with open(path, "rb") as f:
            parts = list(fields(f.read()))
        self.pieces = []
        for number, value in parts:
            if number == 1:
                piece = dict(fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0, piece.get(3, NORMAL)))
        trainer = dict(fields(next((v for n, v in parts if n == 2), b"")))
        rules = dict(fields(next((v for n, v in parts if n == 3), b"")))
        self.prefix, self.squeeze = rules.get(3, 1), rules.get(4, 1)
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        fallback = any(p[2] == BYTE for p in self.pieces)
        if trainer.get(3, UNIGRAM) == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, fallback)
        else:
            model = models.BPE({p: i for i, (p, _, _) in enumerate(self.pieces)}, self._merges(),
                               unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=fallback,
                               cache_capacity=0)
        steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
        if self.squeeze:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        self.memory = WordMemory(model, MARK if self.prefix else "")
        self.reference = None
        self.bytes = pa.array([bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARK, " ").encode() if kind == NORMAL else b""
                               for p, _, kind in self.pieces], pa.binary())

    def _merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces in the order in which they join: best joined piece first."""
        rank = {p: i for i, (p, _, kind) in enumerate(self.pieces) if kind == NORMAL}
        pairs = []
        for piece, score, kind in self.pieces:
            if kind == NORMAL:
                pairs += [(-score, rank[piece[:i]], rank[piece[i:]], piece[:i], piece[i:])
                          for i in range(1, len(piece)) if piece[:i] in rank and piece[i:] in rank]
        return [(a, b) for *_, a, b in sorted(pairs)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.normalizer:
            texts = list(map(self.normalizer.normalize_str, texts))
        lead = " " if self.prefix else ""
        parts = [(lead + t.replace(MARK, " ")).encode() if t else b"" for t in texts]
        data = np.frombuffer(b"".join(parts), np.uint8)
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        # A word begins with the spaces before it, or with its text.
        first = data == ord(" ")
        first[1:] &= data[:-1] != ord(" ")
        first[[end - len(p) for end, p in zip(ends, parts) if p]] = True
        starts = np.flatnonzero(first)
        if not len(starts):
            return [np.empty(0, "<u4") for _ in texts]
        offsets = np.append(starts, len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        known = self.memory.ids(pc.utf8_slice_codeunits(words.dictionary, len(lead)).to_pylist())
        _, until, ids = pa.array(known, pa.large_binary()).take(words.indices).buffers()
        cuts = np.frombuffer(until, np.int64)[np.searchsorted(starts, np.append(0, ends))] // 4
        ids = np.frombuffer(ids or b"", "<u4")
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def agree(self, texts: list[str], found: list[np.ndarray]) -> list[bool]:
        """Whether the reference gives these ids for each whole text."""
        return [np.array_equal(ids, self.reference.encode(t, out_type="numpy")) for ids, t in zip(found, texts)]

    def decode(self, ids: np.ndarray) -> str:
        pieces = pa.LargeListArray.from_arrays([0, len(ids)], self.bytes.take(pa.array(ids)))
        text = pc.binary_join(pieces, b"")[0].as_py().decode("utf-8", "replace")
        return text[1:] if self.prefix else text

    def plain(self, text: str) -> str:
        """What decoding should give back."""
        text = text.replace(MARK, " ")
        return " ".join(w for w in text.split(" ") if w) if self.squeeze else text


@cache
def _load(path: str) -> PieceTokenizer:
    """One for each worker process, kept between its tasks."""
    import sentencepiece
    tokenizer = PieceTokenizer(path)
    tokenizer.reference = sentencepiece.SentencePieceProcessor(model_file=path)
    return tokenizer


def tokenize(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, decode it again, and compare with the reference library.

    Returns (id, ids, round_trip, parity): the token ids; whether decoding gives the
    text back as far as the model's normaliser keeps it; whether the reference library
    gives the same ids for the whole text. Null and empty texts have no tokens.
    """
    def run(block: Block, _: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(model)
        whole = block.data.tobytes()
        texts = [whole[a:b].decode("utf-8", "replace") for a, b in zip(block.starts, block.ends)]
        found = tokenizer.encode(texts)
        same = tokenizer.agree(texts, found)
        back = [tokenizer.decode(ids) == tokenizer.plain(t) for ids, t in zip(found, texts)]
        yield pa.record_batch([block_ids(block), pa.array([ids.astype(np.int32) for ids in found], pa.list_(pa.int32())),
                               pa.array(back, pa.bool_()), pa.array(same, pa.bool_())], ["id", "ids", "round_trip", "parity"])

    return map_docs(docs, run, "id long, ids array<int>, round_trip boolean, parity boolean",
                    id_col, text_col).withColumnRenamed("id", id_col)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pieces_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document with both checks."""
    return tokenize(read_table(spark, data_dir, "documents"), default_model())
