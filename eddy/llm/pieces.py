"""Subword encoding and decoding with a SentencePiece vocabulary.

Texts are cut into words, each with the spaces before it.  The distinct words
of a block are grouped by length, and a group's words advance through the
Viterbi search together: at every position the hashes of all substrings that
end there are looked up among the sorted piece keys, and a maximum over them
gives the best last piece.

Only ranks are stored with the vocabulary's pieces, so a piece's log
probability is taken from its rank by Zipf's law.  Bytes that no piece covers
become byte pieces.  Decoding gives back every text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eddy.llm.textblocks import RangeHasher, blocks, byte_values, utf8

BYTE_SCORE = -25.0  # log probability of a byte piece, below that of every whole piece
LONGEST_WORD = 64  # bytes; longer words are cut between characters
_VALUES = byte_values(seed=71)
_SPACE = 0x20


@dataclass(frozen=True)
class Vocabulary:
    """Piece contents by id, and the pieces' sorted hash keys with ids and scores."""

    data: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    may_be: np.ndarray  # by a key's first 20 bits, whether any piece has them
    longest: int
    byte_ids: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    contents, whole, byte_ids = [], [], np.zeros(256, dtype=np.int32)
    for i in range(model.get_piece_size()):
        text = b""
        if model.is_byte(i):
            text = bytes([int(re.fullmatch("<0x(..)>", model.id_to_piece(i))[1], 16)])
            byte_ids[text[0]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = model.id_to_piece(i).replace("▁", " ").encode()
            whole.append(i)
        contents.append(text)
    data = np.frombuffer(b"".join(contents), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(c) for c in contents])]).astype(np.int64)
    ids = np.array(whole)
    keys = RangeHasher(data, _VALUES)(offsets[ids], offsets[ids + 1])
    order = np.argsort(keys)
    scores = -np.log(np.arange(len(ids)) + 10.0)
    may_be = np.zeros(1 << 20, dtype=bool)
    may_be[(keys >> np.uint64(44)).astype(np.int64)] = True
    return Vocabulary(data, offsets, keys[order], ids[order].astype(np.int32), scores[order], may_be,
                      int(np.diff(offsets)[ids].max()), byte_ids)


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many ranges, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at spaces after other bytes, around line ends, and every so many bytes of a long word."""
    space, line = data == _SPACE, data == 0x0A
    new = line.copy()
    new[1:] |= (space[1:] & ~space[:-1]) | line[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(data)))
    long = lengths > LONGEST_WORD
    if long.any():
        more = (lengths[long] - 1) // LONGEST_WORD
        cuts = np.repeat(starts[long], more) + LONGEST_WORD * (_ragged(np.zeros(len(more), dtype=np.int64), more) + 1)
        for _ in range(3):  # back to the start of the character
            cuts -= (data[cuts] & 0xC0) == 0x80
        starts = np.union1d(starts, cuts)
    return starts


def _best_pieces(vocabulary: Vocabulary, data: np.ndarray, hasher: RangeHasher, starts: np.ndarray,
                 length: int) -> tuple[np.ndarray, np.ndarray]:
    """The best segmentation of words of one length: ids (right-aligned) and their number."""
    words = len(starts)
    score = np.zeros((words, length + 1))
    piece = np.zeros((words, length + 1), dtype=np.int32)
    step = np.zeros((words, length + 1), dtype=np.int64)
    every = np.arange(words)
    for end in range(1, length + 1):
        lengths = np.arange(1, min(end, vocabulary.longest) + 1)
        first = (starts + end)[:, None] - lengths
        keys = hasher(first, (starts + end)[:, None])
        row, column = np.nonzero(vocabulary.may_be[(keys >> np.uint64(44)).astype(np.int64)])
        keys = keys[row, column]
        entry = np.minimum(np.searchsorted(vocabulary.keys, keys), len(vocabulary.keys) - 1)
        true = vocabulary.keys[entry] == keys
        row, column, entry = row[true], column[true], entry[true]
        at = np.full(first.shape, -1)
        at[row, column] = entry
        total = np.full(first.shape, -np.inf)
        total[:, 0] = score[:, end - 1] + BYTE_SCORE
        total[row, column] = vocabulary.scores[entry] + score[row, end - 1 - column]
        best = total.argmax(axis=1)
        score[:, end] = total[every, best]
        step[:, end] = best + 1
        known = at[every, best]
        piece[:, end] = np.where(known >= 0, vocabulary.ids[known], vocabulary.byte_ids[data[starts + end - 1]])
    ids, count, place = np.zeros((words, length), dtype=np.int32), np.zeros(words, dtype=np.int64), np.full(words, length)
    while (left := np.flatnonzero(place > 0)).size:
        count[left] += 1
        ids[left, length - count[left]] = piece[left, place[left]]
        place[left] -= step[left, place[left]]
    return ids, count


def _encode_block(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All piece ids of a block, and how many each text has."""
    if not len(data):
        return np.zeros(0, dtype=np.int32), np.zeros(len(offsets) - 1, dtype=np.int64)
    starts = _word_starts(data, offsets)
    ends = np.append(starts[1:], len(data))
    hasher = RangeHasher(data, _VALUES)
    _, sample, word = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
    lengths = (ends - starts)[sample]
    flat, begin, count = [], np.zeros(len(sample), dtype=np.int64), np.zeros(len(sample), dtype=np.int64)
    done = 0
    for length in np.unique(lengths).tolist():
        group = np.flatnonzero(lengths == length)
        for part in np.array_split(group, len(group) * length // 200_000 + 1):
            ids, n = _best_pieces(vocabulary, data, hasher, starts[sample[part]], length)
            begin[part] = done + np.arange(len(part)) * length + length - n
            count[part] = n
            flat.append(ids.ravel())
            done += ids.size
    ids = np.concatenate(flat)[_ragged(begin[word], count[word])]
    before = np.concatenate([[0], np.cumsum(count[word])])
    return ids, np.diff(before[np.searchsorted(starts, offsets)])


def encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """The piece ids of each text; a space is put before a text, NULL and empty texts have none."""
    texts = texts.cast(pa.large_string())
    space, empty = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    filled = pc.if_else(pc.greater(pc.binary_length(texts), 0), pc.binary_join_element_wise(space, texts, empty), empty)
    parts, counts = [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
    for _, _, data, offsets in blocks(filled):
        ids, n = _encode_block(vocabulary, data, offsets)
        parts.append(ids)
        counts.append(n)
    ends = np.cumsum(np.concatenate(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))


def decode(vocabulary: Vocabulary, pieces: pa.Array) -> pa.Array:
    """The texts that :func:`encode` made the piece ids from."""
    ids = pieces.flatten().to_numpy()
    lengths = np.diff(vocabulary.offsets)[ids]
    data = vocabulary.data[_ragged(vocabulary.offsets[ids], lengths)]
    before = np.concatenate([[0], np.cumsum(lengths)])
    ends = before[np.concatenate([[0], np.cumsum(pieces.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)]
    filled = np.diff(ends) > 0  # each of these begins with the added space
    data = np.delete(data, ends[:-1][filled])
    ends = ends - np.concatenate([[0], np.cumsum(filled)])
    return pa.Array.from_buffers(
        pa.large_string(), len(pieces), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode all texts and check that they decode to themselves.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``pieces`` (the
    ids), ``n_pieces`` and ``exact`` (decoding gave the text back; NULL counts
    as empty) for every row.
    """
    vocabulary = read_vocabulary(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            _, offsets = utf8(whole.column(1))
            first = 0
            while first < whole.num_rows:  # a few megabytes of text at a time
                end = max(int(np.searchsorted(offsets, offsets[first] + (8 << 20))) - 1, first + 1)
                batch = whole.slice(first, end - first)
                pieces = encode(vocabulary, batch.column(1))
                exact = pc.equal(decode(vocabulary, pieces), batch.column(1).cast(pa.string()).fill_null(""))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pieces, pc.list_value_length(pieces), exact],
                    names=["doc_id", "pieces", "n_pieces", "exact"])
                first = end

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, pieces array<int>, n_pieces int, exact boolean")
