"""SentencePiece encoding and decoding in whole-array merge rounds.

A byte-pair model merges, within a text, the adjacent pair whose joined piece scores best, leftmost first,
until no pair is in the vocabulary.  No piece of such a model continues over the start of a word, so words
are independent: the distinct words of a block of texts are laid out as one flat symbol array and all of
them are merged at once.  A round finds each word's best pair with a segmented minimum, merges it, closes
the gaps and drops the words that have no pair left.

The ids equal those of the sentencepiece library for byte-pair models with byte fallback and without
normalisation rules; ``PieceTable`` refuses others.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.arrays import blocks, flat_text, ragged, span_hashes
from matchframe.sources.tables import read_table

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
ENCODE_BYTES = 8 << 20  # more text at a time means fewer distinct words in all


class PieceTable:
    """Arrays over a model's vocabulary: characters, mergeable pairs and the bytes of every piece."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if any(SPACE in pieces[i].lstrip(SPACE) for i in plain) or not model.is_byte(int(self.byte_ids[0])) \
                or model.encode("a  Ａ") != model.encode("a  Ａ".replace(" ", SPACE)) or len(model.decode(model.encode("a  Ａ"))) != 4:
            raise ValueError(f"{model_file}: only models with byte fallback, without normalisation and without pieces across words")
        symbol = {pieces[i]: i for i in plain}
        self.chars = np.full(0x110000, -1, np.int32)  # code point -> piece id
        for text, i in symbol.items():
            if len(text) == 1:
                self.chars[ord(text)] = i
        self.chars[32] = self.chars[ord(SPACE)]
        scores = np.array([model.get_score(i) for i in range(size)])
        order = np.unique(-scores, return_inverse=True)[1].astype(np.int32)  # best score first, ties equal
        pairs = {}
        for text, i in symbol.items():
            for cut in range(1, len(text)):
                left, right = symbol.get(text[:cut]), symbol.get(text[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = i
        self.size = size
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_pieces = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self.rank = order
        # a piece is settled if no pair it takes part in ranks as well as itself: then all its
        # occurrences in a word can be merged in the same round
        self.settled = np.ones(size, bool)
        for part in (self.pair_keys // size, self.pair_keys % size):
            self.settled[part[order[self.pair_pieces] <= order[part]]] = False
        raw = [b"" if model.is_control(i) or model.is_unknown(i) else pieces[i].replace(SPACE, " ").encode() for i in range(size)]
        for b, i in enumerate(self.byte_ids.tolist()):
            raw[i] = bytes([b])
        self.piece_bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.piece_lengths = np.array([len(x) for x in raw], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        # most pairs of symbols are in no piece: a bit table answers for them without a search
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self._slot(self.pair_keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that each pair of symbols joins to, or -1."""
        keys = left.astype(np.int64) * self.size + right
        out = np.full(len(keys), -1, np.int32)
        maybe = np.flatnonzero((left >= 0) & (right >= 0))
        maybe = maybe[self.seen[self._slot(keys[maybe])]]
        at = np.minimum(np.searchsorted(self.pair_keys, keys[maybe]), len(self.pair_keys) - 1)
        hit = self.pair_keys[at] == keys[maybe]
        out[maybe[hit]] = self.pair_pieces[at[hit]]
        return out


def merge_words(table: PieceTable, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many words; returns the remaining symbols and their number per word."""
    word = np.repeat(np.arange(len(counts)), counts)
    done_symbols, done_words = [], []
    pair = np.full(len(symbols), -1, np.int32)  # piece that a symbol joins to with its right neighbour
    inner = np.flatnonzero(word[:-1] == word[1:])
    pair[inner] = table.merged(symbols[inner], symbols[inner + 1])
    while len(symbols):
        rank = np.where(pair >= 0, table.rank[pair], NO_PAIR)
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lengths = np.diff(np.r_[first, len(word)])
        best = np.minimum.reduceat(rank, first)
        open_words = np.repeat(best < NO_PAIR, lengths)
        if not open_words.all():
            done_symbols.append(symbols[~open_words])
            done_words.append(word[~open_words])
            symbols, word, pair, rank = symbols[open_words], word[open_words], pair[open_words], rank[open_words]
            lengths, best = lengths[best < NO_PAIR], best[best < NO_PAIR]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == np.repeat(best, lengths))
        # an unsettled piece is merged at its leftmost place only, for its new pairs may come first
        fresh = np.r_[True, word[at[1:]] != word[at[:-1]]]
        lead = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        at = at[fresh | (table.settled[pair[at]] & table.settled[pair[at[lead]]])]
        # of overlapping places every other one counts, from the left
        run = np.r_[True, at[1:] != at[:-1] + 1]
        nth = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        at = at[nth % 2 == 0]
        symbols[at] = pair[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        moved = at - np.arange(len(at))  # places after closing the gaps
        symbols, word, pair = symbols[keep], word[keep], pair[keep]
        touched = np.zeros(len(word), bool)
        touched[moved] = touched[moved[moved > 0] - 1] = True
        changed = np.flatnonzero(touched)
        pair[changed] = -1
        changed = changed[changed + 1 < len(word)]
        changed = changed[word[changed] == word[changed + 1]]
        pair[changed] = table.merged(symbols[changed], symbols[changed + 1])
    if not done_symbols:
        return np.zeros(0, np.int32), np.zeros(len(counts), np.int64)
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    return symbols[order], np.bincount(word, minlength=len(counts))


def encode_rows(table: PieceTable, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every row (begin and end ids included) and the number of ids per row."""
    rows = len(offsets) - 1
    filled = offsets[1:] > offsets[:-1]
    data = np.insert(data, offsets[:-1][filled], 32)  # each text starts with a space of its own
    offsets = offsets + np.r_[0, np.cumsum(filled)]
    # a word starts at a space that follows something else
    blank = data == 32
    blank[2:] |= (data[2:] == 0x81) & (data[1:-1] == 0x96) & (data[:-2] == 0xE2)
    cut = data == 32
    cut[1:] &= ~blank[:-1]
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    ends = np.r_[starts[1:], len(data)]
    _, sample, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    text = data[ragged(starts[sample], ends[sample] - starts[sample])]
    lengths = np.cumsum(np.r_[0, ends[sample] - starts[sample]])
    chars = np.frombuffer(text.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.diff(np.r_[0, np.cumsum((text & 0xC0) != 0x80)][lengths])
    symbols = table.chars[chars]
    symbols = np.where(symbols < 0, -1 - chars.astype(np.int32), symbols)
    ids, counts = merge_words(table, symbols, counts)
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):  # characters without a piece become their bytes
        raw = [chr(-1 - i).encode("utf-8", "surrogatepass") for i in ids[unknown].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = [len(x) for x in raw]
        starts_of = np.cumsum(sizes) - sizes
        bounds = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(counts)]]
        ids = np.repeat(ids, sizes)
        ids[ragged(starts_of[unknown], sizes[unknown])] = table.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        counts = np.diff(bounds)
    first = np.cumsum(counts) - counts
    flat = ids[ragged(first[word], counts[word])]
    in_row = np.r_[0, np.cumsum(counts[word])][np.searchsorted(starts, offsets)]
    out = np.empty(len(flat) + 2 * rows, np.int32)
    bounds = in_row + 2 * np.arange(rows + 1)
    inside = np.ones(len(out), bool)
    inside[bounds[:-1]] = inside[bounds[1:] - 1] = False
    out[inside] = flat
    out[bounds[:-1]], out[bounds[1:] - 1] = table.begin, table.end
    return out, np.diff(bounds)


def decode_rows(table: PieceTable, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """UTF-8 text of every row of ids; bytes that form no character become U+FFFD."""
    lengths = table.piece_lengths[ids]
    flat = table.piece_bytes[ragged(table.piece_starts[ids], lengths)]
    bounds = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts)]].tolist()
    data = flat.tobytes()
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        text = data[a + 1:b] if data[a:a + 1] == b" " and b > a else data[a:b]
        out.append(text)
    return out


_tables: dict[str, PieceTable] = {}


def piece_table(model_file: str) -> PieceTable:
    """The model's table, built once per worker process."""
    if model_file not in _tables:
        _tables[model_file] = PieceTable(model_file)
    return _tables[model_file]


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """Ids of every text of ``docs``: its id, ids (array of int) and decoded (the text that the ids stand for).

    Begin and end ids are included; a null or empty text has just these two.  One row per row of ``docs``;
    other columns are not read.  ``model_file`` must be readable on every worker.
    """
    def run(batches):
        table = piece_table(model_file)
        for block in blocks(batches, max_bytes=ENCODE_BYTES):
            ids, counts = encode_rows(table, *flat_text(block.column("text")))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(ids)),
                 pa.array([t.decode("utf-8", "replace") for t in decode_rows(table, ids, counts)], pa.string())],
                ["id", "ids", "decoded"])

    return (docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))


def token_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Like ``encode``, with the number of ids and digests instead of ids and texts."""
    def run(batches):
        table = piece_table(model_file)
        for block in blocks(batches, max_bytes=ENCODE_BYTES):
            ids, counts = encode_rows(table, *flat_text(block.column("text")))
            bounds, raw = np.r_[0, np.cumsum(counts) * 4].tolist(), ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]),
                 pa.array([hashlib.sha256(t).hexdigest() for t in decode_rows(table, ids, counts)])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the model lies in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, root, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
