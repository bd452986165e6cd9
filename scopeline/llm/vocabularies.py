"""Pretrained BPE tokenizers, applied once per distinct pre-token instead of once per occurrence.

Texts are split only at positions that are token boundaries regardless of context. The resulting
pre-tokens are encoded by the tokenizer's own library, so the ids match its output exactly.
"""

import json
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from scopeline.llm.arrays import to_binary_array, sizes_to_offsets, flatten_strings
from scopeline.llm.blocks import MEGABYTE
from scopeline.llm.words import SPACE, wrap_strings

# The tokenizer file is sent to every task, so its size is limited.
MAX_FILE_BYTES = 64 * MEGABYTE

# Maximum number of pre-tokens concatenated into one tokenizer input.
_ENCODE_BATCH_SIZE = 64
_SPACE_MARK = "▁"


class Vocabulary(ABC):
    """Base tokenizer wrapper. ``breaks[a, b]`` is true if there is always a token boundary between bytes a and b."""

    breaks: np.ndarray

    @abstractmethod
    def strings(self) -> list[bytes]:
        """Return the decoded bytes of every token that can represent text."""

    @abstractmethod
    def encode(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each pre-token independently and return the concatenated ids and their offsets."""

    def normalised(self, texts: pa.Array) -> pa.Array:
        return texts

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts and each text's offsets into them."""
        data, text_offsets = flatten_strings(self.normalised(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=(1,))
        for start in range(0, len(byte_pairs), MEGABYTE):
            is_boundary[1:-1][start : start + MEGABYTE] = self.breaks.take(
                byte_pairs[start : start + MEGABYTE]
            )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, offsets).dictionary_encode(), np.searchsorted(
            offsets, text_offsets
        )


class ByteLevelVocabulary(Vocabulary):
    """A Hugging Face ``tokenizers`` byte-level BPE model with the standard pre-tokenization regex."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        self._spellings = [
            self._tokenizer.id_to_token(token_id)
            for token_id in range(self._tokenizer.get_vocab_size())
        ]
        self._lengths = np.array(
            [
                len(self._added.get(token_id, token))
                for token_id, token in enumerate(self._spellings)
            ]
        )

        # Mask of bytes that cannot start whitespace or an added token.
        self._openers = np.arange(256) > SPACE
        self._openers[
            [*b"\xc2\xe1\xe2\xe3", *(text[0] for text in self._added.values())]
        ] = False
        is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        self.breaks = np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
        self.breaks[SPACE + 1 : 127, [SPACE, ord("\n")]] = True
        self.breaks[
            np.setdiff1d(range(0x80, 0xC0), self._last_bytes_of_spaces()), SPACE
        ] = True
        for first, second in chain.from_iterable(map(pairwise, self._added.values())):
            self.breaks[first, second] = False

    @staticmethod
    def _last_bytes_of_spaces() -> list[int]:
        return [
            chr(code_point).encode()[-1]
            for code_point in range(0x3001)
            if chr(code_point).isspace()
        ]

    @staticmethod
    def supports(content: bytes) -> bool:
        spec = json.loads(content)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        return (
            spec["model"].get("type", "BPE") == "BPE"
            and not any(
                map(
                    spec["model"].get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and spec["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token[flag]
                for token in spec["added_tokens"]
                for flag in ("single_word", "lstrip", "rstrip")
            )
        )

    def strings(self) -> list[bytes]:
        decoder = tokenizers.decoders.ByteLevel()
        return [decoder.decode([token]).encode() for token in self._spellings]

    def encode(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A space followed by a byte in ``_openers`` always starts a token, so such pre-tokens can be concatenated.
        data, offsets = flatten_strings(pre_tokens)
        starts = offsets[:-1]
        can_concat = (
            (data[starts] == SPACE)
            & (np.diff(offsets) > 1)
            & self._openers[data.take(starts + 1, mode="clip")]
        )
        can_concat &= not any(SPACE in text for text in self._added.values())
        can_concat[::_ENCODE_BATCH_SIZE] = False
        inputs = (
            to_binary_array(data, np.append(starts[~can_concat], offsets[-1]))
            .cast(pa.large_string())
            .to_pylist()
        )
        batches = (
            self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            for texts in batched(inputs, 256)
        )
        ids = np.fromiter(
            chain.from_iterable(result.ids for batch in batches for result in batch),
            np.uint32,
        )
        return ids, np.searchsorted(sizes_to_offsets(self._lengths[ids]), offsets)


class PieceVocabulary(Vocabulary):
    """A SentencePiece model with byte fallback and no normalisation other than adding a leading space."""

    def __init__(self, content: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        piece_ids = list(range(model.get_piece_size()))
        is_reserved = np.any(
            [
                check(piece_ids)
                for check in (model.is_byte, model.is_control, model.is_unknown)
            ],
            axis=0,
        )
        pieces = model.id_to_piece(np.flatnonzero(~is_reserved).tolist())
        self._pieces = [piece.replace(_SPACE_MARK, " ").encode() for piece in pieces]
        # Merges only produce vocabulary pieces, so two characters can merge only if they are adjacent in some piece.
        self.breaks = np.ones((256, 256), bool)
        self.breaks[:, 0x80:0xC0] = False
        self.breaks[
            tuple(
                zip(*set(chain.from_iterable(map(pairwise, self._pieces))), strict=True)
            )
        ] = False

    @staticmethod
    def supports(content: bytes) -> bool:
        vocabulary = PieceVocabulary(content)
        probe = (
            "  "
            + "".join(map(chr, chain(range(1, 0xD800), range(0xE000, 0x20000))))
            + "  "
        )
        return (
            vocabulary._model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
            and vocabulary._model.encode("\n", out_type=str) == [_SPACE_MARK, "<0x0A>"]
            and not any(b"\n" in piece for piece in vocabulary._pieces)
        )

    def strings(self) -> list[bytes]:
        return [*self._pieces, *(bytes([byte]) for byte in range(128))]

    def normalised(self, texts: pa.Array) -> pa.Array:
        prefixed = wrap_strings(
            pc.replace_substring(texts, _SPACE_MARK, " "), b" ", b""
        )
        return pc.if_else(pc.equal(texts, ""), pa.scalar(b"", prefixed.type), prefixed)

    def encode(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Newlines never merge, so prefixing each pre-token with one separates them within a single input.
        data, offsets = flatten_strings(wrap_strings(pre_tokens, b"\n", b""))
        inputs = (
            to_binary_array(
                data, np.append(offsets[:-1:_ENCODE_BATCH_SIZE], offsets[-1])
            )
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(self._model.encode(text)[1:] for text in inputs),
            np.uint32,
        )
        is_separator = np.isin(np.flatnonzero(data == ord("\n")), offsets, kind="table")
        separator_indices = np.flatnonzero(ids == self._model.piece_to_id("<0x0A>"))[
            is_separator
        ]
        return np.delete(ids, separator_indices), np.append(
            separator_indices, len(ids)
        ) - np.arange(len(offsets))


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer that is sent to tasks, so executors do not need access to its source directory."""

    kind: type[Vocabulary]
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read a ``.json`` or ``.model`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Raises ``ValueError`` if this module cannot determine the tokenizer's token boundaries in advance.
        """
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        vocab_cls = {".json": ByteLevelVocabulary, ".model": PieceVocabulary}.get(
            path.suffix
        )
        content = path.read_bytes()
        if vocab_cls is None or not vocab_cls.supports(content):
            raise ValueError(
                f"{path} is neither plain byte-level BPE nor SentencePiece without normalisation"
            )
        return cls(vocab_cls, content)

    def load(self) -> Vocabulary:
        # Disable tokenizer threading by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self.kind(self.content)
