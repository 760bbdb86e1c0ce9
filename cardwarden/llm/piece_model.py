"""Rebuild a SentencePiece model using components from the ``tokenizers`` library."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from cardwarden.llm.arrays import from_binary, to_binary
from cardwarden.llm.encoding import Encoder, Tokens
from cardwarden.llm.workers import kept_between_tasks

SPACE_MARKER = "▁"
Piece = ModelProto.SentencePiece
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceModel:
    """Encoder and decoder for a SentencePiece unigram or BPE model.

    ``original`` is the same model loaded with the ``sentencepiece`` library, for parity checks.
    """

    def __init__(self, model_file: bytes):
        proto = ModelProto.FromString(model_file)
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark the ends of words are not supported")
        self.original = SentencePieceProcessor(model_proto=model_file)
        self._rules = proto.normalizer_spec
        self._normaliser = _normaliser(self._rules)
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, proto) for piece in proto.pieces]
        )
        self._is_marked = np.array(
            [piece.piece.startswith(SPACE_MARKER) for piece in proto.pieces]
        )

        tokenizer = Tokenizer(_build_tokenizer_model(proto))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        user_symbols = [
            piece.piece for piece in proto.pieces if piece.type == Piece.USER_DEFINED
        ]
        tokenizer.add_tokens(user_symbols)
        has_multiword_pieces = any(
            SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER) for piece in proto.pieces
        )
        self._encoder = Encoder(tokenizer, by_word=not has_multiword_pieces)

    def encode(self, texts: pa.Array) -> Tokens:
        if self._normaliser:
            texts = pa.array(
                map(self._normaliser.normalize_str, texts.to_pylist()), pa.string()
            )
        if self._rules.add_dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return self._encoder.encode(texts)

    def decode(self, tokens: Tokens) -> pa.Array:
        """Decode tokens, mapping out-of-vocabulary ids to unknown and invalid bytes to U+FFFD."""
        in_vocabulary = (tokens.ids >= 0) & (tokens.ids < len(self._surfaces))
        ids = np.where(in_vocabulary, tokens.ids, self.original.unk_id())
        data, token_offsets = from_binary(self._surfaces.take(ids))
        text_offsets = token_offsets[tokens.bounds]
        texts = to_binary(data, text_offsets)
        if len(ids) and (
            self._rules.add_dummy_prefix or self._rules.remove_extra_whitespaces
        ):
            first_nonempty_ids = ids[
                token_offsets[:-1].searchsorted(text_offsets[:-1], "right") - 1
            ]
            without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
            texts = pc.if_else(
                self._is_marked[first_nonempty_ids], without_prefix, texts
            )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [INVALID_BYTE_PATTERN.sub("�", text) for text in escaped], pa.string()
            )


@kept_between_tasks
def piece_model(model_file: bytes) -> PieceModel:
    """Return the model for the given file contents, cached per worker."""
    return PieceModel(model_file)


def _normaliser(spec) -> normalizers.Normalizer | None:
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
        steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
    return normalizers.Sequence(steps) if steps else None


def _build_tokenizer_model(proto: ModelProto) -> models.Model:
    """Build the unigram or BPE model.

    Reserved pieces are prefixed with a space so that they never match pre-tokenised text.
    """
    spec = proto.trainer_spec
    reserved_types = (Piece.CONTROL, Piece.UNKNOWN, Piece.UNUSED)
    tokens = [
        f" {piece.piece}" if piece.type in reserved_types else piece.piece
        for piece in proto.pieces
    ]
    scores = {
        piece.piece: piece.score for piece in proto.pieces if piece.type == Piece.NORMAL
    }
    unk_id = [piece.type for piece in proto.pieces].index(Piece.UNKNOWN)
    if spec.model_type == TrainerSpec.UNIGRAM:
        # A byte piece such as <0x41> must score lower than its six literal characters combined.
        penalty_score = 7 * min(scores.values()) - 60
        vocabulary = [(token, scores.get(token, penalty_score)) for token in tokens]
        return models.Unigram(vocabulary, unk_id, spec.byte_fallback)
    if spec.model_type == TrainerSpec.BPE:
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            _build_bpe_merges(scores),
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=spec.byte_fallback,
        )
    raise ValueError("only unigram and BPE models are supported")


def _build_bpe_merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Return all pairs of pieces that merge into another piece, highest score first.

    SentencePiece breaks ties by merging leftmost first. Preferring a longer left piece mimics this.
    """
    splits = [(piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))]
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    return sorted(merges, key=lambda merge: (-scores["".join(merge)], -len(merge[0])))


def _piece_to_bytes(piece: Piece, proto: ModelProto) -> bytes:
    if piece.type == Piece.CONTROL:
        return b""
    if piece.type == Piece.UNKNOWN:
        return proto.trainer_spec.unk_surface.encode()
    if piece.type == Piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    return piece.piece.replace(SPACE_MARKER, " ").encode()
