"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the pieces with the highest sum of log scores (Viterbi).  The
pieces lie in a double-array trie of bytes.  Characters without a piece become
byte pieces, so decoding gives back every text exactly.

The search runs over all distinct words of a slice of texts at once: array
operations walk the trie from every character, then settle the best path one
position after another in all words together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from dutyroll.llm.text_bytes import Texts, Words, hash_words, ranges, text_slices

#: Stands for a space inside this module; the byte never occurs in UTF-8.
SPACE = 0xFF
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
#: How much worse than the worst piece an unknown character is.
UNKNOWN_PENALTY = 10.0


class PieceModel(NamedTuple):
    """The trie (``base``, ``owner``, ``piece``), scores, and the bytes of each piece."""

    base: np.ndarray
    owner: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    text: np.ndarray
    text_offsets: np.ndarray
    byte_pieces: np.ndarray


def build_trie(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A double-array trie: the child of node ``n`` by byte ``b`` is ``base[n] + b``, if that slot's owner is ``n``."""
    tree: dict = {}
    for key, number in keys.items():
        node = tree
        for byte in key:
            node = node.setdefault(byte, {})
        node[-1] = number
    size = 1024
    base, owner, piece = [0] * size, [-1] * size, [-1] * size
    owner[0], free, waiting = 0, 1, [(0, tree)]
    while waiting:
        slot, node = waiting.pop()
        piece[slot] = node.pop(-1, -1)
        if not node:
            continue
        children = sorted(node)
        while owner[free] >= 0:
            free += 1
        start = first_try = max(free - children[0], 1)
        while True:
            if start + 512 > len(owner):
                base += [0] * len(base)
                owner += [-1] * len(owner)
                piece += [-1] * len(piece)
            if all(owner[start + byte] < 0 for byte in children):
                break
            start += 1
        if start - first_try > 100:
            # The slots before are nearly full; later nodes need not try them again.
            free = start
        base[slot] = start
        for byte in children:
            owner[start + byte] = slot
            waiting.append((start + byte, node[byte]))
    # Leaves keep base 0, whose slots belong to the root or to nobody.
    return np.array(base, np.int32), np.array(owner, np.int32), np.array(piece, np.int32)


def build_model(pieces: list[tuple[str, float]], byte_pieces: dict[int, int]) -> PieceModel:
    """A model from pieces with log scores, in order of their ids; byte pieces are given as byte: id.

    Pieces that are no text, such as control marks, have a score of None.
    """
    encoded = [piece.encode().replace("▁".encode(), bytes([SPACE])) for piece, _ in pieces]
    for byte, number in byte_pieces.items():
        encoded[number] = bytes([SPACE if byte == 0x20 else byte])
    keys = {key: i for i, (key, (_, score)) in enumerate(zip(encoded, pieces)) if score is not None and key}
    lengths = [len(key) for key in encoded]
    known = [score for _, score in pieces if score is not None]
    scores = np.array([-np.inf if score is None else score for _, score in pieces] + [min(known) - UNKNOWN_PENALTY])
    return PieceModel(*build_trie(keys), scores, np.frombuffer(b"".join(encoded), np.uint8),
                      np.concatenate([[0], np.cumsum(lengths)]), np.array([byte_pieces[b] for b in range(256)], np.int32))


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece model file with byte fallback.

    A unigram model brings its log scores.  A merge model only ranks its pieces,
    so they get the log frequencies that Zipf's law gives to those ranks.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    unigram = proto.trainer_spec.model_type == 1
    pieces, byte_pieces, rank = [], {}, 0
    for number, piece in enumerate(proto.pieces):
        score = None
        if piece.type in (_NORMAL, _USER_DEFINED):
            rank += 1
            score = piece.score if unigram else -float(np.log(rank + 10))
        elif piece.type == _BYTE:
            byte_pieces[int(piece.piece[1:-1], 16)] = number
        pieces.append((piece.piece, score))
    return build_model(pieces, byte_pieces)


def _edges(model: PieceModel, data: np.ndarray, word_ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every piece that fits somewhere: ``(start, end, piece)``; characters without one get piece -1."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    following = np.append(starts[1:], len(data))
    at, node, limit = starts, np.zeros(len(starts), np.int64), word_ends[starts]
    found, depth = [], 0
    while len(at):
        child = model.base[node] + data[at + depth]
        fits = model.owner[child] == node
        at, node, limit, depth = at[fits], child[fits], limit[fits], depth + 1
        whole = model.piece[node] >= 0
        found.append((at[whole], at[whole] + depth, model.piece[node[whole]]))
        longer = at + depth < limit
        at, node, limit = at[longer], node[longer], limit[longer]
    start, end, piece = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    character_end = np.zeros(len(data), np.int64)
    character_end[starts] = following
    known = np.zeros(len(data), bool)
    known[start[end == character_end[start]]] = True
    unknown = starts[~known[starts]]
    return (np.concatenate([start, unknown]), np.concatenate([end, character_end[unknown]]),
            np.concatenate([piece, np.full(len(unknown), -1)]))


def _stable_order(values: np.ndarray) -> np.ndarray:
    """Like a stable argsort; 16-bit numbers sort several times faster."""
    small = not len(values) or values.max() < 1 << 16
    return np.argsort(values.astype(np.uint16) if small else values, kind="stable")


def encode_words(model: PieceModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of each word: all piece ids, and where each word's ids begin."""
    lengths = np.diff(offsets)
    word = np.repeat(np.arange(len(lengths)), lengths)
    start, end, piece = _edges(model, data, np.repeat(offsets[1:], lengths))
    place = start - offsets[word[start]]
    order = _stable_order(place)
    start, end, piece, place = start[order], end[order], piece[order], place[order]
    # A word of n bytes has n + 1 nodes.
    source, target, score = start + word[start], end + word[start], model.scores[piece]
    first, last = offsets[:-1] + np.arange(len(lengths)), offsets[1:] + np.arange(len(lengths))
    best = np.full(len(data) + len(lengths), -np.inf)
    best[first] = 0.0
    chosen = np.zeros(len(best), np.int64)
    cuts = np.flatnonzero(np.diff(place, prepend=-1, append=-1)) if len(place) else np.zeros(1, np.int64)
    for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        total = best[source[low:high]] + score[low:high]
        to = target[low:high]
        better = total > best[to]
        best[to[better]] = total[better]
        chosen[to[better]] = np.arange(low, high)[better]

    steps, at, owner = [], last, np.arange(len(lengths))
    while len(at):
        edge = chosen[at]
        steps.append((owner, edge))
        at = source[edge]
        more = at != first[owner]
        at, owner = at[more], owner[more]
    owner, edge = (np.concatenate(part)[::-1] for part in zip(*steps)) if steps else (np.zeros(0, np.int64),) * 2
    in_order = _stable_order(owner)
    owner, edge = owner[in_order], edge[in_order]
    count = np.where(piece[edge] < 0, end[edge] - start[edge], 1)
    ids = np.repeat(piece[edge], count)
    spelled = ids < 0
    ids[spelled] = model.byte_pieces[data[ranges(start[edge], count)[spelled]] % SPACE]
    return ids.astype(np.int32), np.concatenate([[0], np.cumsum(np.bincount(owner, count, len(lengths)))]).astype(np.int64)


def encode_texts(model: PieceModel, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and where each text's ids begin.  Every text but an empty one starts with a space."""
    filled = np.diff(texts.offsets) > 0
    data = np.insert(np.where(texts.data == 0x20, np.uint8(SPACE), texts.data), texts.offsets[:-1][filled], SPACE)
    offsets = texts.offsets + np.concatenate([[0], np.cumsum(filled)])
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    # No piece has a space after another character, so each run of spaces starts a word.
    space = data == SPACE
    begins = space & ~np.concatenate([[False], space[:-1]])
    begins[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    words = Words(starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))
    hashes = hash_words(Texts(0, 0, data, offsets), words, fold_case=False)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    lengths = (words.ends - words.starts)[first]
    ids, id_offsets = encode_words(model, data[ranges(starts[first], lengths)], np.concatenate([[0], np.cumsum(lengths)]))
    counts = np.diff(id_offsets)[which]
    totals = np.concatenate([[0], np.cumsum(counts)])
    return ids[ranges(id_offsets[which], counts)], totals[words.row_offsets]


def decode_pieces(model: PieceModel, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text begins."""
    lengths = np.diff(model.text_offsets)[ids]
    data = model.text[ranges(model.text_offsets[ids], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
    filled = np.diff(ends) > 0
    data = np.delete(np.where(data == SPACE, np.uint8(0x20), data), ends[:-1][filled])
    return data, ends - np.concatenate([[0], np.cumsum(filled)])


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, identical`` for every document.

    Whole texts are encoded, and each is decoded again at once: ``identical``
    says that this gave the text back.  Null and empty texts have no pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceModel(*shared.value)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids, offsets = encode_texts(own, texts)
                data, ends = decode_pieces(own, ids, offsets)
                same = np.diff(ends) == np.diff(texts.offsets)
                if not (same.all() and np.array_equal(data, texts.data)):
                    same &= np.array([np.array_equal(data[a:b], texts.data[c:d]) for a, b, c, d in zip(
                        ends[:-1], ends[1:], texts.offsets[:-1], texts.offsets[1:])])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(texts.first, texts.last - texts.first),
                    "piece_ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                    "n_pieces": pa.array(np.diff(offsets)), "identical": pa.array(same)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece_ids array<int>, n_pieces long, identical boolean")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, text`` from ``doc_id, piece_ids``; null and empty lists of pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(model))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceModel(*shared.value)
        for batch in batches:
            pieces = batch.column("piece_ids")
            counts = pieces.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            data, ends = decode_pieces(own, pieces.flatten().to_numpy(), np.concatenate([[0], np.cumsum(counts)]))
            text = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": text.cast(pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, f"doc_id {kind}, text string")
