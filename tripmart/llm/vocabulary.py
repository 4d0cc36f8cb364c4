"""Load a SentencePiece model file into the arrays used for encoding and decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2 as model_format

from tripmart.llm.arrays import sizes_to_offsets, mix64

SPACE_MARKER = "▁"
NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeRules:
    """The BPE merge sequence of each piece, used to check whether two pieces can be adjacent.

    Each row of ``stages`` is one step in building a piece from its characters: the leftmost part,
    the rightmost part, and the rank of the next merge. ``pairs`` lists the mergeable pairs of
    pieces in ascending order, and ``ranks`` holds their merge ranks (lower merges first).
    """

    first_stage: np.ndarray
    stages: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE builds both pieces of each pair before merging across the boundary."""
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self.first_stage[left]
        right = self.first_stage[right]
        leftmost, rightmost, next_merge = self.stages.T
        while len(pending):
            pair = rightmost[left] << 32 | leftmost[right]
            index = np.searchsorted(self.pairs, pair)
            boundary_rank = np.where(
                self.pairs[index] == pair, self.ranks[index], NO_MERGE_RANK
            )
            left_rank = next_merge[left]
            right_rank = next_merge[right]
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_separate[pending[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return is_separate


class AdjacencyCache:
    """Fixed-size cache for ``MergeRules.stay_apart``, since a few pairs make up most text."""

    def __init__(self, rules: MergeRules, num_slots: int = 1 << 20):
        self._rules = rules
        self._cache = np.full(num_slots, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        slots = (mix64(pairs.view(np.uint64)) & (len(self._cache) - 1)).view(np.int64)
        entries = self._cache[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            keys, inverse = np.unique(pairs[misses], return_inverse=True)
            new_entries = keys << 1 | self._rules.stay_apart(
                keys >> 32, keys & 0xFFFFFFFF
            )
            entries[misses] = self._cache[slots[misses]] = new_entries[inverse]
        return entries & 1 == 1


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces. ``ids``, ``letters`` and ``bounds`` cover those that can match text."""

    ids: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    surfaces: pa.Array
    opens_with_space: np.ndarray
    unknown: int
    byte_ids: np.ndarray | None
    merges: MergeRules | None
    adds_space: bool
    trims_spaces: bool
    splits_at_spaces: bool
    # The serialized model, or None if normalization only escapes whitespace.
    normalizer: bytes | None


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a unigram or BPE model. Models with user-defined or unused pieces are rejected."""
    return _parse_vocabulary(Path(path).read_bytes())


@lru_cache(maxsize=2)
def _parse_vocabulary(content: bytes) -> Vocabulary:
    model = model_format.ModelProto.FromString(content)
    trainer = model.trainer_spec
    spec = model.normalizer_spec
    piece_types = model.SentencePiece
    entries = list(model.pieces)
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
        or any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in entries
        )
    ):
        raise ValueError("Only plain unigram and BPE models are supported")

    def get_piece_ids(piece_type: int) -> dict[str, int]:
        return {
            entry.piece: id_
            for id_, entry in enumerate(entries)
            if entry.type == piece_type
        }

    pieces, byte_map = get_piece_ids(piece_types.NORMAL), get_piece_ids(
        piece_types.BYTE
    )
    (unknown_id,) = get_piece_ids(piece_types.UNKNOWN).values()
    byte_ids = [
        byte_map[f"<0x{byte:02X}>"]
        for byte in range(256 if trainer.byte_fallback else 0)
    ]
    surfaces = {
        id_: piece.replace(SPACE_MARKER, " ").encode() for piece, id_ in pieces.items()
    }
    surfaces |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
    surfaces[unknown_id] = trainer.unk_surface.encode()
    scores = np.array([entry.score for entry in entries])
    scores[unknown_id] = scores[list(pieces.values())].min() - 10
    lengths = np.array([len(entry.piece) for entry in entries])
    lengths[unknown_id] = 1

    merges = None
    if trainer.model_type == trainer.BPE:
        merges, pieces = _build_merge_rules(pieces, scores)
    escape_only = spec.escape_whitespaces and not spec.remove_extra_whitespaces
    return Vocabulary(
        ids=np.array(list(pieces.values())),
        letters=to_code_points("".join(pieces)),
        bounds=sizes_to_offsets([len(piece) for piece in pieces]),
        lengths=lengths,
        scores=scores,
        surfaces=pa.array([surfaces.get(id_, b"") for id_ in range(len(entries))]),
        opens_with_space=np.array(
            [entry.piece.startswith(SPACE_MARKER) for entry in entries]
        ),
        unknown=unknown_id,
        byte_ids=np.array(byte_ids) if byte_ids else None,
        merges=merges,
        adds_space=spec.add_dummy_prefix,
        trims_spaces=spec.remove_extra_whitespaces,
        splits_at_spaces=not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        ),
        normalizer=None if escape_only and not spec.precompiled_charsmap else content,
    )


def _build_merge_rules(
    pieces: dict[str, int], scores: np.ndarray
) -> tuple[MergeRules, dict[str, int]]:
    """Return the BPE merge rules and the pieces that are reachable through them."""
    if not set("".join(pieces)) <= set(pieces):
        raise ValueError("Each character of a BPE piece must be a piece itself")
    rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
    rank = {piece: rank_by_id[id_] for piece, id_ in pieces.items()}
    first_stage = np.zeros(len(scores), np.int64)
    stages = []
    reachable = {}
    for piece, id_ in pieces.items():
        first_stage[id_], parts = len(stages), list(piece)
        while True:
            pair_ranks = [
                rank.get(left + right, NO_MERGE_RANK) for left, right in pairwise(parts)
            ]
            best_rank = min(pair_ranks, default=NO_MERGE_RANK)
            stages.append((pieces[parts[0]], pieces[parts[-1]], best_rank))
            if best_rank == NO_MERGE_RANK:
                break
            pos = pair_ranks.index(best_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 1:
            reachable[piece] = id_

    splits = sorted(
        (pieces[piece[:pos]] << 32 | pieces[piece[pos:]], rank[piece])
        for piece in pieces
        for pos in range(1, len(piece))
        if piece[:pos] in pieces and piece[pos:] in pieces
    )
    pairs, ranks = np.array([*splits, (np.iinfo(np.int64).max, NO_MERGE_RANK)]).T.copy()
    return MergeRules(first_stage, np.array(stages), pairs, ranks), reachable
