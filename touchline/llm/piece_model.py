"""An array-backed SentencePiece BPE model, with a check for which pieces may be adjacent.

Byte-pair encoding (BPE) merges the best-ranked adjacent pair first, so it cannot be expressed as a sum of
scores. However, a piece sequence is the encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, 2023). The encoding is therefore a path through a lattice.
"""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# SentencePiece's whitespace marker. Pieces are stored here with plain spaces instead.
SPACE_MARK = "▁"

_NO_MERGE_RANK = np.iinfo(np.int32).max
_PieceType = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    # Indexed by piece id: the decoded bytes, their length, and whether the piece starts with the whitespace marker.
    surfaces: list[bytes]
    lengths: np.ndarray
    opens_word: np.ndarray
    # The ids that merging can produce, with their bytes as the rows of a padded matrix.
    searchable: np.ndarray
    spellings: np.ndarray
    # Indexed by byte value: the byte-fallback id used for out-of-vocabulary characters.
    byte_ids: np.ndarray
    # The merge states that build each piece from its characters, starting at ``history_starts[id]``.
    # Each state holds the first part, the last part, and the rank of the next merge.
    history_starts: np.ndarray
    history: np.ndarray
    # Sorted ``left * vocab_size + right`` keys of the pairs that merge into a piece, and that piece's rank.
    merge_pairs: np.ndarray
    merge_ranks: np.ndarray
    unknown_id: int
    adds_space: bool

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of adjacent pieces, whether BPE builds both without merging across their boundary."""
        first_part, last_part, next_rank = self.history
        is_compatible = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        left = self.history_starts[left]
        right = self.history_starts[right]
        while len(pairs):
            boundary_key = (
                last_part[left].astype(np.int64) * len(self.surfaces)
                + first_part[right]
            )
            index = np.searchsorted(self.merge_pairs, boundary_key)
            boundary_rank = np.where(
                self.merge_pairs[index] == boundary_key,
                self.merge_ranks[index],
                _NO_MERGE_RANK,
            )
            # Among equal ranks the leftmost merge comes first.
            crosses_boundary = (boundary_rank < next_rank[left]) & (
                boundary_rank <= next_rank[right]
            )
            is_complete = (
                np.minimum(next_rank[left], next_rank[right]) == _NO_MERGE_RANK
            )
            is_compatible[pairs[is_complete & ~crosses_boundary]] = True
            left_is_next = next_rank[left] <= next_rank[right]
            is_active = ~(is_complete | crosses_boundary)
            pairs = pairs[is_active]
            left = (left + left_is_next)[is_active]
            right = (right + ~left_is_next)[is_active]
        return is_compatible


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece ``.model`` file, raising ``ValueError`` if its configuration is unsupported.

    Only the configuration most language models use is supported: BPE within words, with byte fallback
    and identity normalisation.
    """
    proto = ModelProto.FromString(Path(path).read_bytes())
    texts = [piece.piece.replace(SPACE_MARK, " ") for piece in proto.pieces]
    ids = {
        texts[piece_id]: piece_id
        for piece_id, piece in enumerate(proto.pieces)
        if piece.type == _PieceType.NORMAL
    }
    _validate_model(proto, ids)
    ranks = np.unique([-piece.score for piece in proto.pieces], return_inverse=True)[
        1
    ].tolist()
    rank_by_text = {text: ranks[piece_id] for text, piece_id in ids.items()}

    history = []
    history_starts = np.zeros(len(texts), np.int32)
    searchable = []
    merges = {len(texts) ** 2: _NO_MERGE_RANK}
    for text, piece_id in ids.items():
        for left, right in (
            (text[:split_at], text[split_at:]) for split_at in range(1, len(text))
        ):
            if left in ids and right in ids:
                merges[ids[left] * len(texts) + ids[right]] = ranks[piece_id]
        states = _merge_states(text, rank_by_text)
        if states[-1][0] == text:
            searchable.append(piece_id)
            history_starts[piece_id] = len(history)
            history += [(ids[first], ids[last], rank) for first, last, rank in states]

    surfaces = [
        _surface_bytes(text, piece.type, proto)
        for text, piece in zip(texts, proto.pieces)
    ]
    byte_ids = {
        surfaces[piece_id][0]: piece_id
        for piece_id, piece in enumerate(proto.pieces)
        if piece.type == _PieceType.BYTE
    }
    merge_pairs, merge_ranks = np.array(sorted(merges.items())).T.copy()
    return PieceModel(
        surfaces=surfaces,
        lengths=np.array([len(surface) for surface in surfaces], np.int32),
        opens_word=np.array([text.startswith(" ") for text in texts]),
        searchable=np.array(searchable, np.int32),
        spellings=np.array([surfaces[piece_id] for piece_id in searchable])[
            :, None
        ].view(np.uint8),
        byte_ids=np.array([byte_ids[value] for value in range(256)], np.int32),
        history_starts=history_starts,
        history=np.array(history, np.int32).T.copy(),
        merge_pairs=merge_pairs,
        merge_ranks=merge_ranks,
        unknown_id=proto.trainer_spec.unk_id,
        adds_space=proto.normalizer_spec.add_dummy_prefix,
    )


def _merge_states(
    text: str, rank_by_text: dict[str, int]
) -> list[tuple[str, str, int]]:
    parts, states = list(text), []
    while True:
        candidates = [
            (rank_by_text.get(left + right, _NO_MERGE_RANK), i)
            for i, (left, right) in enumerate(pairwise(parts))
        ]
        rank, i = min(candidates, default=(_NO_MERGE_RANK, 0))
        states.append((parts[0], parts[-1], rank))
        if rank == _NO_MERGE_RANK:
            return states
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def _surface_bytes(text: str, piece_type: int, proto: ModelProto) -> bytes:
    if piece_type == _PieceType.BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return (
        {_PieceType.CONTROL: "", _PieceType.UNKNOWN: proto.trainer_spec.unk_surface}
        .get(piece_type, text)
        .encode()
    )


def _validate_model(proto: ModelProto, pieces: dict[str, int]) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    requirements = {
        "byte-pair encoding": trainer.model_type == TrainerSpec.BPE,
        "byte fallback": trainer.byte_fallback,
        "identity normalisation": not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        ),
        "no user-defined or unused pieces": all(
            p.type not in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for p in proto.pieces
        ),
        "no pieces across words": all(" " not in text.lstrip(" ") for text in pieces),
        "a piece for each character that it merges": set("".join(pieces))
        <= pieces.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the SentencePiece model must have {', '.join(unmet)}")
