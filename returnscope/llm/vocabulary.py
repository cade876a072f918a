"""Loading the vocabularies of pretrained tokenizers."""

import os
from dataclasses import dataclass
from typing import NamedTuple, Self

import sentencepiece

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; its content is sent to the executors.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Piece(NamedTuple):
    """A regular text token, with whitespace markers replaced by spaces."""

    text: str
    id: int
    score: float


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary with byte fallback.

    ``surfaces`` holds the decoded bytes for each token id. The 256 byte tokens have
    consecutive ids starting at ``first_byte_id``.
    """

    pieces: tuple[Piece, ...]
    surfaces: tuple[bytes, ...]
    first_byte_id: int

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a ``.model`` file. The model must use byte fallback and must not normalise text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        first_byte_id = model.piece_to_id("<0x00>")
        probe = "A  ﬁ\n"
        preserves_text = model.normalize(probe).replace(SPACE_MARK, " ") == f" {probe}"
        if not (preserves_text and model.is_byte(first_byte_id)):
            raise ValueError(f"{path} normalises text or has no byte fallback")
        pieces, surfaces = [], []
        for piece_id in range(model.get_piece_size()):
            if model.is_byte(piece_id):
                surfaces.append(bytes([piece_id - first_byte_id]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                text = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
                pieces.append(Piece(text, piece_id, model.get_score(piece_id)))
                surfaces.append(text.encode())
        return cls(tuple(pieces), tuple(surfaces), first_byte_id)
