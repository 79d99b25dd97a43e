"""Load pretrained tokenizer vocabularies. Each is read once and shipped to the executors."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

_SPACE_MARKER = "▁"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary. Each sequence is indexed by piece id.

    ``spellings`` holds the UTF-8 bytes of each piece, which are empty for control pieces.
    ``leading_space`` indicates whether the tokenizer prepends a space to every text.
    """

    spellings: list[bytes]
    is_byte: list[bool]
    scores: np.ndarray
    leading_space: bool


def read_sentencepiece(path: str) -> PieceVocabulary:
    """Read the vocabulary from a SentencePiece ``.model`` file."""
    model = SentencePieceProcessor(model_file=path)

    def get_piece_bytes(piece_id: int) -> bytes:
        if model.is_byte(piece_id):
            return bytes([int(model.id_to_piece(piece_id).strip("<>"), 16)])
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            return b""
        return model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()

    piece_ids = range(model.get_piece_size())
    return PieceVocabulary(
        spellings=[get_piece_bytes(piece_id) for piece_id in piece_ids],
        is_byte=[model.is_byte(piece_id) for piece_id in piece_ids],
        scores=np.array([model.get_score(piece_id) for piece_id in piece_ids]),
        leading_space=model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER),
    )
