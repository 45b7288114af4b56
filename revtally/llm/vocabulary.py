"""Loading of public tokenizer files, which are read on the driver and shipped with the tasks."""

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

PIECE_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker and its surface form for the unknown piece.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `default_name` under the TOKENIZER_DIR directory."""
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a tokenizer's path, or set TOKENIZER_DIR to find {default_name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)


class PieceVocabulary:
    """Vocabulary of a SentencePiece model with byte fallback, indexed by piece id.

    `surfaces` holds the decoded bytes of each id, with whitespace markers replaced by spaces.
    `ordinary` maps the pieces that can match text to their ids, and `fallback` does the same for
    single bytes that have no ordinary piece.
    """

    def __init__(self, path: str | None = None):
        self.model = resolve_tokenizer_path(path, PIECE_MODEL).read_bytes()
        processor = SentencePieceProcessor(model_proto=self.model)
        piece_ids = range(processor.get_piece_size())
        self.unknown = processor.unk_id()
        self.scores = [processor.get_score(piece_id) for piece_id in piece_ids]
        self.adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self.surfaces = []
        self.ordinary = {}
        byte_to_id = {}
        for piece_id in piece_ids:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surface = bytes([int(piece.strip("<>"), 16)])
                byte_to_id[surface] = piece_id
            elif processor.is_unknown(piece_id) or processor.is_control(piece_id):
                surface = (
                    UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surface = piece.replace(SPACE_MARK, " ").encode()
                self.ordinary[surface] = piece_id
            self.surfaces.append(surface)
        if len(byte_to_id) < 256:
            raise ValueError(
                "the model needs byte fallback, so that it can spell any text"
            )
        self.fallback = {
            byte: byte_id
            for byte, byte_id in byte_to_id.items()
            if byte not in self.ordinary
        }
