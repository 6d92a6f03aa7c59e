"""SentencePiece encoding and decoding with forward states shared among words of equal prefix.

A text is cut into marked words (a word with the spaces before it). The distinct marked words are
sorted, which lays them out as a depth-first walk of their trie: a word keeps the forward states of
the prefix it shares with the word before it and computes only the rest. For a unigram model the
state is the Viterbi score and the best last piece. For a BPE model it is the last piece of the
prefix's encoding: a sequence of pieces is what the merges give exactly when they give each pair of
neighbours, so that piece is the one which fits the state where it begins.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.common import read_table
from wardline.llm.words import Texts, hashes, ragged, slices

MARK = "▁"
SLICE = 1_000_000  # bytes of text encoded at a time; bounds the work arrays
CACHED = 300_000  # marked words a worker remembers
CACHED_PAIRS = 1_000_000  # neighbours whose fit a worker remembers


@dataclass
class Vocabulary:
    """Pieces of a model file: their ids and scores, the ids of the 256 byte pieces, and the text of each id.

    stems maps every beginning of a piece to the piece's id, or to -1 if it is no piece itself.
    """

    bpe: bool
    ids: dict[str, int]
    scores: list[float]
    bytes_at: list[int]
    texts: list[bytes]
    stems: dict[str, int] = field(default_factory=dict)
    fits: dict[int, bool] = field(default_factory=dict)
    cache: dict[int, bytes] = field(default_factory=dict)
    name: str = ""

    def merges(self, text: str) -> list[str]:
        """The text's pieces after all merges, best score first, leftmost first among equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                k = self.ids.get(parts[i] + parts[i + 1])
                if k is not None and (best is None or self.scores[k] > best):
                    best, at = self.scores[k], i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: int, before_text: str, piece: int, text: str) -> bool:
        """Whether the merges leave these two neighbours (before -1: this piece alone) as they are."""
        pair = (before + 1) * len(self.texts) + piece
        known = self.fits.get(pair)
        if known is None:
            wanted = [text] if before < 0 else [before_text, text]
            known = self.merges("".join(wanted)) == wanted
            if len(self.fits) > CACHED_PAIRS:
                self.fits.clear()
            self.fits[pair] = known
        return known


_learned: dict[str, tuple[dict, dict]] = {}


def keep_learned(vocabulary: Vocabulary) -> None:
    """Go on with what earlier tasks of this worker learned about the same model; one model is kept."""
    if not vocabulary.name:
        return
    if vocabulary.name not in _learned:
        _learned.clear()
        _learned[vocabulary.name] = (vocabulary.fits, vocabulary.cache)
    vocabulary.fits, vocabulary.cache = _learned[vocabulary.name]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a unigram or BPE model that keeps texts as they are, with byte pieces for unknown characters."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        proto.ParseFromString(f.read())
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or proto.trainer_spec.model_type not in (1, 2):
        raise ValueError("only unigram and BPE models with identity normalisation and a leading space are supported")
    model = SentencePieceProcessor(model_proto=proto.SerializeToString())
    ids, bytes_at, texts = {}, [-1] * 256, []
    for i in range(len(model)):
        piece, text = model.id_to_piece(i), b""
        if model.is_byte(i):
            text = bytes([int(piece[3:5], 16)])
            bytes_at[text[0]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            ids[piece], text = i, piece.replace(MARK, " ").encode()
        texts.append(text)
    if -1 in bytes_at:
        raise ValueError("the model has no byte pieces, so unknown characters could not be restored")
    if any(MARK in p.lstrip(MARK) or "\n" in p for p in ids):
        raise ValueError("the model has pieces that reach over word ends")
    stems = {p[:i]: -1 for p in ids for i in range(1, len(p))} | ids
    scores, name = [model.get_score(i) for i in range(len(model))], hashlib.sha256(proto.SerializeToString()).hexdigest()
    return Vocabulary(proto.trainer_spec.model_type == 2, ids, scores, bytes_at, texts, stems, name=name)


def encode_sorted(words: Iterable[str], vocabulary: Vocabulary) -> Iterator[list[int]]:
    """Piece ids of each marked word. Sorted words share the states of their common prefixes.

    The state after a prefix: where its last piece starts, that piece's id (-1: a character in byte
    pieces) and, for a unigram model, the best total score. `alive` holds for each prefix the starts
    from which its end is still the beginning of some piece.
    """
    stems, scores, bpe, fits = vocabulary.stems, vocabulary.scores, vocabulary.bpe, vocabulary.fits
    unknown, width = min(scores) - 10, len(vocabulary.texts)
    starts, pieces, totals = [0], [-1], [0.0]
    alive: list[list[tuple[int, str]]] = [[]]
    last = ""
    for word in words:
        same = 0
        for a, b in zip(word, last):
            if a != b:
                break
            same += 1
        del starts[same + 1 :], pieces[same + 1 :], totals[same + 1 :], alive[same + 1 :]
        for end in range(same, len(word)):
            letter = word[end]
            now, start, best, total = [], end, -1, None
            for begin, stem in alive[end]:
                stem += letter
                piece = stems.get(stem)
                if piece is None:
                    continue
                now.append((begin, stem))
                if piece < 0 or (bpe and total is not None):
                    continue
                if bpe:
                    before = pieces[begin]
                    fit = fits.get((before + 1) * width + piece)
                    if fit is None:
                        fit = vocabulary.follows(before, word[starts[begin] : begin], piece, stem)
                    if fit:
                        start, best, total = begin, piece, 0.0
                elif total is None or totals[begin] + scores[piece] > total:
                    start, best, total = begin, piece, totals[begin] + scores[piece]
            piece = stems.get(letter)
            if piece is not None:
                now.append((end, letter))
                if piece >= 0 and (total is None or (not bpe and totals[end] + scores[piece] > total)):
                    start, best, total = end, piece, totals[end] + scores[piece]
            starts.append(start)
            pieces.append(best)
            totals.append(totals[end] + unknown if total is None else total)
            alive.append(now)
        last, found, at = word, [], len(word)
        while at:
            if pieces[at] >= 0:
                found.append(pieces[at])
            else:
                found.extend(vocabulary.bytes_at[b] for b in reversed(word[at - 1].encode()))
            at = starts[at]
        found.reverse()
        yield found


def _marked_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the marked words; line feeds stand alone, since no piece holds one."""
    data, n = texts.data, len(texts.data)
    begins = np.zeros(n + 1, dtype=bool)
    begins[texts.offsets] = True
    space, feed = data == 32, data == 10
    begins[:n] |= feed
    begins[1:n] |= (space[1:] & ~space[:-1]) | feed[:-1]
    start = np.flatnonzero(begins[:n])
    return start, np.append(start[1:], n)


def encode_texts(texts: Texts, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All piece ids of the texts (each already led by its extra space) and the offsets of each text's ids."""
    if not len(texts.data):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    start, end = _marked_words(texts)
    keys, first, inverse = np.unique(hashes(texts.data, start, end), return_index=True, return_inverse=True)
    cache, names = vocabulary.cache, keys.tolist()
    if len(cache) > CACHED:
        cache.clear()
    held, raw = texts.data.tobytes(), {}
    for name, s, e in zip(names, start[first].tolist(), end[first].tolist(), strict=True):
        if name not in cache:
            raw[held[s:e].decode().replace(" ", MARK)] = name
    new = sorted(raw)
    for word, found in zip(new, encode_sorted(new, vocabulary), strict=True):
        cache[raw[word]] = np.array(found, dtype=np.int32).tobytes()
    coded = [cache[name] for name in names]
    length = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 4
    flat = np.frombuffer(b"".join(coded), dtype=np.int32)
    at = np.cumsum(length) - length
    ids = flat[ragged(at[inverse], length[inverse])]
    total = np.concatenate([[0], np.cumsum(length[inverse])])
    return ids, total[np.searchsorted(start, texts.offsets)]


def decode_ids(ids: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the pieces one after another, and the number of bytes before each piece and after the last."""
    length = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    flat, at = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(length) - length
    return flat[ragged(at[ids], length[ids])], np.concatenate([[0], np.cumsum(length[ids])])


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All columns but text, plus token_ids, n_tokens and round_trip (decoding gives the text back).

    A null text has null token_ids, 0 tokens and counts as restored; an empty text has no tokens.
    Only texts with the model's own space mark (U+2581) don't come back as they were: it reads as a
    space. Existing columns of the new names are replaced.
    """
    from pyspark.sql.types import StructType

    kept = [c for c in documents.columns if c not in ("text", "token_ids", "n_tokens", "round_trip")]
    frame = documents.select(*kept, "text")

    space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    whole = lambda column: next(slices(column, column.nbytes + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_learned(vocabulary)
        for batch in batches:
            for part in slices(batch.column("text"), SLICE):
                # Only a slice at a time is copied, so a task's memory doesn't follow the batch.
                n = len(part)
                column = batch.column("text").slice(part.first, n).cast(pa.large_string())
                spaced = pc.if_else(pc.greater(pc.binary_length(column), 0), pc.binary_join_element_wise(space, column, none, null_handling="skip"), column)
                raw = whole(spaced)
                texts = whole(pc.replace_substring(spaced, MARK, " ")) if pc.any(pc.match_substring(spaced, MARK)).as_py() else raw
                ids, offsets = encode_texts(texts, vocabulary)
                back, place = decode_ids(ids, vocabulary.texts)
                if len(back) == len(raw.data) and np.array_equal(place[offsets], raw.offsets):
                    wrong = np.concatenate([[0], np.cumsum(back != raw.data)])
                    same = wrong[raw.offsets[1:]] == wrong[raw.offsets[:-1]]
                else:
                    same = np.array([np.array_equal(back[place[offsets[i]] : place[offsets[i + 1]]], raw.data[raw.offsets[i] : raw.offsets[i + 1]]) for i in range(n)])
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                lists = pc.if_else(column.is_null(), pa.scalar(None, lists.type), lists)
                rows = batch.slice(part.first, n)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists, pa.array(np.diff(offsets)), pa.array(same)], names=[*kept, "token_ids", "n_tokens", "round_trip"])

    extra = StructType.fromDDL("token_ids array<int>, n_tokens long, round_trip boolean").fields
    return frame.mapInArrow(run, StructType(frame.schema.fields[:-1] + extra))


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All columns but token_ids, plus text; null token_ids give a null text. An existing text is replaced."""
    from pyspark.sql.types import StringType, StructField, StructType

    kept = [c for c in tokens.columns if c not in ("token_ids", "text")]
    frame = tokens.select(*kept, "token_ids")
    pieces = vocabulary.texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else b"".join([pieces[i] for i in ids])[1:].decode("utf-8", "replace") for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*kept, "text"])

    return frame.mapInArrow(run, StructType([*frame.schema.fields[:-1], StructField("text", StringType())]))


def default_model() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every whole document."""
    documents = read_table(spark, folder, "documents")
    return encode(documents.select("doc_id", "text"), load_vocabulary(model_file or default_model()))
