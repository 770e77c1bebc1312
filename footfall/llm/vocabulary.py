"""A SentencePiece vocabulary stored as byte strings, with a trie for vectorised matching."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from footfall.llm.batches import (
    build_binary_column,
    flatten_binary_column,
    counts_to_offsets,
)

_SPACE_MARK = "▁"

# Zipf-Mandelbrot law: the piece of rank r has probability proportional to 1 / (r + _RANK_OFFSET).
_RANK_OFFSET = 2.7


@dataclass(frozen=True)
class Vocabulary:
    """Piece lookup tables and a double-array trie.

    ``spellings`` and ``log_chances`` hold the bytes and log probability of each piece id, and
    ``byte_pieces`` holds the fallback piece for each byte.

    In the trie, byte ``b`` transitions from a state to ``base[state] + b`` if that slot's
    ``parent`` is the state. ``piece_at`` is the id of the piece ending at a state, or -1.
    ``joined`` flags the byte bigrams that occur within any piece.
    """

    spellings: pa.Array
    log_chances: np.ndarray
    byte_pieces: np.ndarray
    prefix: bytes
    base: np.ndarray
    parent: np.ndarray
    piece_at: np.ndarray
    joined: np.ndarray

    @classmethod
    def of(
        cls,
        pieces: list[bytes],
        log_probs: np.ndarray,
        byte_pieces: list[int],
        prefix: bytes = b" ",
    ) -> "Vocabulary":
        """Build a vocabulary from pieces and their log probabilities.

        Empty pieces are never emitted. ``prefix`` is prepended to every text.
        """
        fallback_ids = set(byte_pieces)
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece and piece_id not in fallback_ids
        }
        has_bigram = np.zeros(2**16, bool)
        has_bigram[
            [a << 8 | b for piece in piece_to_id for a, b in zip(piece, piece[1:])]
        ] = True
        piece_array = pa.array(pieces, pa.large_binary())
        return cls(
            piece_array,
            np.asarray(log_probs, float),
            np.array(byte_pieces, np.int32),
            prefix,
            *_build_double_array_trie(piece_to_id),
            has_bigram,
        )

    @classmethod
    def from_model(cls, model: bytes) -> "Vocabulary":
        """Load a vocabulary from the contents of a ``.model`` file, which must have byte fallback.

        A unigram model's scores are log probabilities. A BPE model only stores its merge order, so
        probabilities are estimated from rank using Zipf's law.
        """
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        byte_pieces = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(processor.is_byte(byte_pieces)):
            raise ValueError("The SentencePiece model has no byte fallback")
        special_mask = np.any(
            [
                processor.is_control(ids),
                processor.is_unknown(ids),
                processor.is_unused(ids),
            ],
            axis=0,
        )
        pieces = [
            b"" if is_special else piece.replace(_SPACE_MARK, " ").encode()
            for piece, is_special in zip(processor.id_to_piece(ids), special_mask)
        ]
        for byte, piece_id in enumerate(byte_pieces):
            pieces[piece_id] = bytes([byte])

        special_mask[byte_pieces] = True
        scores = np.array(processor.get_score(ids))
        if (scores == scores.round()).all():
            weights = 1 / (np.cumsum(~special_mask) + _RANK_OFFSET)
            scores = np.log(weights / weights[~special_mask].sum())
        scores[special_mask] = scores[~special_mask].min()
        adds_space = processor.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        return cls.of(pieces, scores, byte_pieces, b" " if adds_space else b"")

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield matches as ``(length, indices into starts, piece ids)``, by increasing length.

        ``max_lengths`` limits the match length in bytes at each start offset.
        """
        active = np.arange(len(starts))
        state = np.zeros(len(starts), np.intp)
        length = 0
        while len(active):
            slot = self.base[state] + data[length:][starts[active]]
            valid = np.flatnonzero(self.parent[slot] == state)
            active = active[valid]
            state = slot[valid]
            length = length + 1
            piece_ids = self.piece_at[state]
            matched = np.flatnonzero(piece_ids >= 0)
            yield length, active[matched], piece_ids[matched]
            extendable = np.flatnonzero(max_lengths[active] > length)
            active = active[extendable]
            state = state[extendable]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of ids to bytes, skipping special ids and stripping the prefix."""
        data, piece_offsets = flatten_binary_column(self.spellings.take(ids.flatten()))
        counts = ids.value_lengths().fill_null(0).to_numpy()
        decoded = build_binary_column(data, piece_offsets[counts_to_offsets(counts)])
        without_prefix = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), without_prefix, decoded)


def _build_double_array_trie(
    pieces: dict[bytes, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a double-array trie, placing each state's children in the next free range of slots."""
    children: dict[bytes, set[int]] = {}
    for piece in pieces:
        for length, byte in enumerate(piece):
            children.setdefault(piece[:length], set()).add(byte)
    slots, bases, size = {b"": 0}, {}, 256
    for prefix, next_bytes in children.items():
        bases[prefix] = size - min(next_bytes)
        slots.update(
            {prefix + bytes([byte]): bases[prefix] + byte for byte in next_bytes}
        )
        size = bases[prefix] + max(next_bytes) + 1

    base, parent, piece_at = np.zeros(size + 256, np.intp), *np.full(
        (2, size + 256), -1, np.int32
    )
    base[[slots[prefix] for prefix in bases]] = list(bases.values())
    parent[list(slots.values())] = [
        slots[prefix[:-1]] if prefix else -1 for prefix in slots
    ]
    piece_at[[slots[piece] for piece in pieces]] = list(pieces.values())
    return base, parent, piece_at
