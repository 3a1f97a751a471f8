"""Fast exact use of the ``tokenizers`` library inside Spark tasks.

Byte-pair encoding works on one pre-split word at a time, and a single space
between two visible characters is always such a split in the byte-level and
the word-end families of tokenizers. So a text can be cut at these spaces, each
distinct piece encoded once, and the ids put together again: the result equals
encoding the whole text, for a fraction of the work. Texts with other white
space next to a space, and tokenizer files for which the rule does not hold,
are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# White space beside a space, a space at either end, or the mark used for cutting.
_UNSAFE_SPACE = r"(\x00|^ | $|[\s\x0b\x1c-\x1f\x{85}\p{Z}] | [\s\x0b\x1c-\x1f\x{85}\p{Z}])"
# What nearly all pieces look like: their only space comes first, and what follows it begins and ends visibly.
_SPACE_FIRST = r"^ V([^ \x00]*V)?$".replace("V", r"[^\x00\s\x0b\x1c-\x1f\x{85}\p{Z}]")
# Bytes of text encoded together; bounds the memory of one step.
_STEP_BYTES = 4_000_000
# How byte-level tokenizers write a space in their tokens.
_SPACE_BYTE = "\u0120"
# Pieces a worker remembers before it forgets those not in use, and bytes of them.
_MEMO_PIECES, _MEMO_BYTES = 300_000, 16 << 20
# Pieces handed to the tokenizer at once.
_STEP_PIECES = 20_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes columns of whole texts to token ids, each distinct piece once.

    Null texts encode like empty ones. Padding, truncation and added begin or
    end tokens are off; special strings inside texts are handled as the library
    does by default.
    """

    def __init__(self, path: str, memo_pieces: int = _MEMO_PIECES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.cuts_at_spaces = _cuts_at_spaces(spec)
        self.vocabulary_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._begins_with_space = None
        if self.cuts_at_spaces and _is_byte_level(spec):
            tokens = self.tokenizer.get_vocab(with_added_tokens=True)
            self._begins_with_space = np.zeros(max(tokens.values()) + 1, bool)
            self._begins_with_space[[id_ for token, id_ in tokens.items() if token.startswith(_SPACE_BYTE)]] = True
        self._memo_pieces = memo_pieces
        self._forget()

    def encode(self, texts: pa.Array, step_bytes: int = _STEP_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yields ``(ids, ends)`` for consecutive runs of texts.

        ``ids`` holds the ids of a run's texts one after the other as unsigned
        32-bit integers, ``ends`` where each text's ids end. A run has ``step_bytes``
        of text or a single one; smaller runs take less memory and a little more time.
        """
        if texts.null_count:
            texts = texts.fill_null("")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(texts):
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + step_bytes, side="right")))
            yield self._encode_run(texts.slice(at, end - at))
            at = end

    def _encode_run(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cut = pa.ListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int32()), texts)
        if self.cuts_at_spaces:
            # A piece that follows a cut keeps its space.
            pieces = pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
            whole = pc.match_substring_regex(texts, _UNSAFE_SPACE)
            cut = pc.if_else(whole, cut, pieces) if pc.any(whole).as_py() else pieces
        last = np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False), dtype=np.int64)
        words = pc.dictionary_encode(cut.flatten())
        which = words.indices.to_numpy(zero_copy_only=False)
        ids, starts, lengths = self._piece_ids(words.dictionary)
        lengths = lengths[which]
        return ids[_spans(starts[which], lengths)], np.cumsum(lengths, dtype=np.int64)[last - 1]

    def _forget(self) -> None:
        """Start without known pieces: their texts, their ids one after the other, and how many each has."""
        self._pieces = pa.array([], pa.string())
        self._ids, self._lengths = np.zeros(0, np.uint32), np.zeros(0, np.int32)

    def _piece_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where among them those of each of the distinct pieces start and how many it has."""
        if pieces.type != self._pieces.type:
            self._pieces = self._pieces.cast(pieces.type)
        spots = pc.index_in(pieces, value_set=self._pieces).fill_null(-1).to_numpy(zero_copy_only=False).copy()
        new = np.flatnonzero(spots < 0)
        if len(new):
            parts = list(self._encoded(pieces.take(pa.array(new))))
            new = new[np.concatenate([at for at, _, _ in parts])]
            spots[new] = np.arange(len(self._pieces), len(self._pieces) + len(new))
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(pa.array(new))])
            self._ids = np.concatenate([self._ids, *(ids for _, ids, _ in parts)])
            self._lengths = np.concatenate([self._lengths, *(lengths for _, _, lengths in parts)])
        ids, lengths = self._ids, self._lengths[spots]
        starts = (np.cumsum(self._lengths, dtype=np.int32) - self._lengths)[spots]
        if len(self._pieces) > self._memo_pieces or self._pieces.nbytes > _MEMO_BYTES:
            # Pieces in use now are kept, unless they alone are too much.
            self._forget()
            if pieces.nbytes <= _MEMO_BYTES:
                self._pieces, self._ids, self._lengths = pieces, ids[_spans(starts, lengths)], lengths
        return ids, starts, lengths

    def _encoded(self, pieces: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Which pieces were encoded, their ids one after the other, and how many each has, until all are.

        Pieces with just a space in front are encoded as one text. Of a piece's tokens only the
        first begins with a space, which tells the pieces apart.
        """
        alone = np.arange(len(pieces))
        if self._begins_with_space is not None:
            joins = pc.match_substring_regex(pieces, _SPACE_FIRST).to_numpy(zero_copy_only=False)
            alone, together = np.flatnonzero(~joins), np.flatnonzero(joins)
            for at in range(0, len(together), _STEP_PIECES):
                part = together[at:at + _STEP_PIECES]
                text = pc.binary_join(pa.ListArray.from_arrays([0, len(part)], pieces.take(pa.array(part))), "")[0].as_py()
                encoding, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
                ids = np.array(encoding.ids, np.uint32)
                begins = np.flatnonzero(self._begins_with_space[ids])
                if len(begins) == len(part):
                    yield part, ids, np.diff(begins, append=len(ids)).astype(np.int32)
                else:
                    # Some token only looks as if it began with a space.
                    alone = np.append(alone, part)
        for at in range(0, len(alone), _STEP_PIECES):
            part = alone[at:at + _STEP_PIECES]
            found = [array("I", encoding.ids) for encoding in self.tokenizer.encode_batch_fast(
                pieces.take(pa.array(part)).to_pylist(), add_special_tokens=False)]
            yield part, np.concatenate(found, dtype=np.uint32), np.fromiter(map(len, found), np.int32, len(found))


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places from each start on, as many as its length says."""
    places = np.repeat(starts - (np.cumsum(lengths, dtype=np.int32) - lengths), lengths)
    places += np.arange(len(places), dtype=np.int32)
    return places


def _is_byte_level(spec: dict) -> bool:
    return (spec.get("pre_tokenizer") or {}).get("type") == "ByteLevel"


def _cuts_at_spaces(spec: dict) -> bool:
    """Whether every single space between visible characters is a word boundary."""
    if any(re.search(r"\s", token["content"]) or token["lstrip"] or token["rstrip"]
           or token["single_word"] for token in spec.get("added_tokens", [])):
        return False
    if spec["model"]["type"] != "BPE" or spec["model"].get("dropout"):
        return False
    split = spec.get("pre_tokenizer") or {}
    byte_level = (split.get("type") == "ByteLevel" and split.get("use_regex")
                  and not split.get("add_prefix_space") and not spec.get("normalizer"))
    return bool(byte_level or spec["model"].get("end_of_word_suffix") and _drops_spaces(split))


def _drops_spaces(split: dict) -> bool:
    """Whether the first pre-tokenizer keeps only matches that hold no white space."""
    first = (split.get("pretokenizers") or [{}])[0]
    pattern = first.get("pattern", {}).get("Regex", "")
    return (first.get("type") == "Split" and first.get("behavior") == "Removed"
            and bool(first.get("invert")) and r"[^\s" in pattern and " " not in pattern)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per file and Python worker, so that its memo outlives a task."""
    return PieceEncoder(path)
