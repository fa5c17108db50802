"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut into words, each a run of spaces with what follows it; no piece
of the vocabularies served reaches over the start of such a run. All distinct
new words of a batch are merged together: their symbols lie in one flat array,
and every round finds the best pair of each word by a segmented minimum,
merges its leftmost places and compacts the array, until no pair is left.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from feedworks.llm.shared import add_columns, text_groups, tokenizer_file
from feedworks.llm.word_store import WordStore

SPACE = "▁"
NO_RANK = np.int64(1) << 30
WORDS = re.compile(" +[^ ]*")

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceModel:
    """The tables of one model file: pair merges, byte pieces and piece texts."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        self.size, self.begin, self.end = library.vocab_size(), library.bos_id(), library.eos_id()
        names = [library.id_to_piece(i) for i in range(self.size)]
        special = [library.is_control(i) or library.is_unknown(i) for i in range(self.size)]
        ids = {n: i for i, n in enumerate(names) if not special[i] and not library.is_byte(i)}
        if any(SPACE in n.lstrip(SPACE) for n in ids):
            raise ValueError("the model has pieces with a space after other characters")
        scores = np.array([library.get_score(i) for i in range(self.size)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.bytes = np.zeros(256, np.int32)
        for i in range(self.size):
            if library.is_byte(i):
                self.bytes[int(names[i][3:5], 16)] = i
        pairs = [
            (ids[n[:k]] * (1 << 32) + ids[n[k:]], ranks[i], i)
            for n, i in ids.items() for k in range(1, len(n)) if n[:k] in ids and n[k:] in ids
        ]
        table = np.array(sorted(pairs), np.int64)
        self.keys, self.ranks, self.merged = table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()
        self.chars = np.full(0x110000, -1, np.int64)
        for n, i in ids.items():
            if len(n) == 1:
                self.chars[ord(n)] = i
        texts = [
            b"" if library.is_control(i) else " ⁇ ".encode() if library.is_unknown(i)
            else bytes([int(n[3:5], 16)]) if library.is_byte(i) else n.replace(SPACE, " ").encode()
            for i, n in enumerate(names)
        ]
        self.control = np.array([library.is_control(i) for i in range(self.size)])
        self.spaced = np.array([n.startswith(SPACE) for n in names])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (lower merges first) and merged piece of symbol pairs."""
        key = left * (1 << 32) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[at] == key
        return np.where(known, self.ranks[at], NO_RANK), self.merged[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of words that each follow one space, and the ids of each."""
        flat = "".join(SPACE + w.replace(" ", SPACE) for w in words)
        points = np.frombuffer(flat.encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
        # Characters without a piece stand above all ids; no pair has them.
        symbol = np.where(self.chars[points] >= 0, self.chars[points], self.size + points)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, merged = self._next_pairs(symbol, word)
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(first, append=len(word))
            best = np.minimum.reduceat(rank, first)
            over = np.repeat(best == NO_RANK, length)
            if over.any():
                done.append((word[over], symbol[over]))
                symbol, word, rank, merged = (x[~over] for x in (symbol, word, rank, merged))
                if not len(symbol):
                    break
                length, best = length[best < NO_RANK], best[best < NO_RANK]
            at = self._leftmost(symbol, word, rank, merged, np.repeat(best, length))
            symbol[at] = merged[at]
            stays = np.ones(len(symbol), bool)
            stays[at + 1] = False
            place = np.cumsum(stays) - 1
            symbol, word, rank, merged = (x[stays] for x in (symbol, word, rank, merged))
            at = place[at]
            touched = np.zeros(len(symbol), bool)
            touched[at] = touched[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(touched)
            rank[changed], merged[changed] = self._next_pairs(symbol, word, changed)
        return self._with_bytes(done, len(words))

    def _next_pairs(self, symbol, word, at=None):
        """Rank and piece of each symbol (or those at ``at``) with its right neighbour in the word."""
        at = np.arange(len(symbol)) if at is None else at
        right = np.minimum(at + 1, len(symbol) - 1)
        rank, merged = self.pair(symbol[at], symbol[right])
        return np.where((right > at) & (word[right] == word[at]), rank, NO_RANK), merged

    def _leftmost(self, symbol, word, rank, merged, best):
        """Places to merge now: the leftmost best pair of each word, and its other
        places too where merging them in turn brings up no better or equal pair."""
        hit = rank == best
        hit[1:] &= ~hit[:-1] | (word[1:] != word[:-1])  # of overlapping places, the first
        at = np.flatnonzero(hit)
        first = np.diff(word[at], prepend=-1) != 0
        several = ~first
        several[:-1] |= ~first[1:]
        chosen = first.copy()
        if several.any():
            chosen[several] |= self._calm(symbol, word, merged, at[several], best)
        return at[chosen]

    def _calm(self, symbol, word, merged, at, best):
        """Whether the word of each place can have all its places ``at`` merged at once."""
        last = len(symbol) - 1
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, last)
        joined = np.zeros(len(at), bool)
        joined[1:] = (at[1:] == at[:-1] + 2) & (word[at[1:]] == word[at[:-1]])
        left = np.where(joined, merged[np.concatenate([at[:1], at[:-1]])], symbol[before])
        new_left = np.where((at > 0) & (joined | (word[before] == word[at])), self.pair(left, merged[at])[0], NO_RANK)
        new_right = np.where((at + 2 <= last) & (word[after] == word[at]), self.pair(merged[at], symbol[after])[0], NO_RANK)
        start = np.flatnonzero(np.diff(word[at], prepend=-1))
        calm = np.minimum.reduceat(np.minimum(new_left, new_right), start) > best[at[start]]
        return np.repeat(calm, np.diff(start, append=len(at)))

    def _with_bytes(self, done, n_words):
        word = np.concatenate([w for w, _ in done]) if done else np.empty(0, np.int64)
        symbol = np.concatenate([s for _, s in done]) if done else np.empty(0, np.int64)
        order = np.argsort(word, kind="stable")
        word, symbol = word[order], symbol[order]
        odd = np.flatnonzero(symbol >= self.size)
        if len(odd):
            spelled = [chr(c).encode() for c in symbol[odd] - self.size]
            times = np.ones(len(symbol), np.int64)
            times[odd] = [len(b) for b in spelled]
            where = np.repeat(symbol >= self.size, times)
            word, symbol = np.repeat(word, times), np.repeat(symbol, times)
            symbol[where] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbol.astype(np.int32), np.bincount(word, minlength=n_words)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: control ids are silent, the space before the first piece goes,
        and bytes that are no UTF-8 become U+FFFD each."""
        ids = ids[~self.control[ids]]
        if not len(ids):
            return ""
        starts = self.text_ends[ids]
        counts = self.text_ends[ids + 1] - starts
        ends = np.cumsum(counts)
        text = self.text[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1])].tobytes()
        return text[int(self.spaced[ids[0]]):].decode("utf-8", "each_byte")


@lru_cache(2)
def _loaded(model: bytes) -> tuple[PieceModel, WordStore]:
    loaded = PieceModel(model)
    return loaded, WordStore(loaded.encode_words)


def words_of(text: str) -> list[str]:
    """The words of a text, each without the one space that precedes it
    (the first follows the space that the model puts before a text)."""
    text = text.replace(SPACE, " ")
    if not text:
        return []
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return [w[1:] for w in WORDS.findall(" " + text)]


def encode(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """``df`` with the piece ids of its texts, between the begin and end ids.

    ``model`` is the content of a SentencePiece BPE model file. The ids are
    little-endian unsigned 32-bit integers in a binary column. Null and empty
    texts get the begin and end ids alone. A column named ``ids`` is replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        tables, store = _loaded(model)
        edge = [np.array([i], "<u4").tobytes() for i in (tables.begin, tables.end)]
        out = []
        for group in text_groups(texts):
            flat, ends = store.encode([words_of(t) for t in group])
            flat, start = flat.astype("<u4"), 0
            for end in ends:
                out.append(flat[start:end].tobytes().join(edge))
                start = end
        return [pa.array(out, pa.binary())]

    return add_columns(df, [text], [StructField(ids, BinaryType())], compute, keep)


def count(ids: str) -> Column:
    """Number of piece ids in a column of the format of :func:`encode`."""
    return (F.length(ids) / 4).cast("long")


def decode(df: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """``df`` with the text of its piece ids (the format of :func:`encode`); null ids give an empty text."""

    def compute(column: pa.Array) -> list[pa.Array]:
        tables, _ = _loaded(model)
        return [pa.array([tables.decode(np.frombuffer(x.as_py() or b"", "<u4").astype(np.int64)) for x in column], pa.string())]

    return add_columns(df, [ids], [StructField(text, StringType())], compute, keep)


def piece_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: number of piece ids, and digests of the ids and of the text decoded from them.

    ``tokenizers`` is the folder of the model file (default: TOKENIZER_DIR).
    """
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    out = decode(encode(docs, model, keep=["doc_id"]), model)
    return out.select(
        "doc_id", count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
