"""Loading of public tokenizer files, and per-task caching to avoid re-encoding repeated text fragments."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from stayline.llm.arrays import StringBuffer, is_space

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Pre-tokenization regex for word-level vocabularies that drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Pre-tokenization regex for byte-level vocabularies.
BYTE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Normalisers that need no context across whitespace or letter-to-punctuation boundaries.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Tokenizer files are only read by the submitting process; their content is broadcast to tasks.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` JSON file, and whether texts can safely be encoded in fragments."""

    content: str
    is_divisible: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        content = Path(path).read_text(encoding="utf-8")
        return cls(content, _is_splittable(json.loads(content)))

    def load(self) -> Tokenizer:
        """Load the tokenizer without truncation or padding. Parallelism defaults to off, as a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def fragments(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Split texts into fragments that can be encoded independently without changing the result.

        Each text is a single fragment unless splitting is known to be safe. Returns the distinct fragments, the
        dictionary code of each fragment, and each text's offset into those codes.
        """
        data, offsets = StringBuffer.of(texts)
        boundaries = (
            _safe_split_mask(data)
            if self.is_divisible
            else np.zeros(len(data) + 1, bool)
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        distinct, codes = StringBuffer(data, boundaries).distinct()
        distinct = (
            distinct.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        return distinct, codes, np.searchsorted(boundaries, offsets)


class FragmentEncoder:
    """Encodes fragments as little-endian uint32 token ids, exactly matching the file's tokenizer.

    If the tokenizer is compatible, short Latin fragments use tiktoken, which is several times faster on them. tiktoken
    merges any adjacent pair that forms a token, in token id order. This is equivalent to applying the merge list if
    merged token ids increase in merge order and each token encodes to itself. Both conditions are validated here.
    """

    def __init__(self, file: TokenizerFile) -> None:
        self.file, self.ranks = file, None
        spec = json.loads(file.content)
        model = spec["model"]
        added_patterns = (re.escape(token["content"]) for token in spec["added_tokens"])
        self.is_plain = re.compile(
            "".join(f"(?!.*{token})" for token in added_patterns)
            + r"[\t-\r -\u024f]{1,64}",
            re.DOTALL,
        )
        has_default_options = not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        if (
            file.is_divisible
            and spec["pre_tokenizer"]["type"] == "ByteLevel"
            and model["type"] == "BPE"
            and has_default_options
        ):
            self.ranks = _validated_merge_ranks(model, file.load())

    def prepare(self) -> Callable[[list[str]], Iterator[bytes]]:
        """Build the encoding function for a single task."""
        tokenizer, ranks = self.file.load(), self.ranks
        fast_encoder = ranks and tiktoken.Encoding(
            "", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        def encode(fragments: list[str]) -> Iterator[bytes]:
            for fragment in fragments:
                if fast_encoder and self.is_plain.fullmatch(fragment):
                    ids = fast_encoder.encode_ordinary(fragment)
                else:
                    ids = tokenizer.encode(fragment, add_special_tokens=False).ids
                yield struct.pack(f"<{len(ids)}I", *ids)

        return encode


class FragmentCache:
    """Caches ``compute`` results per fragment. The cache is cleared once its estimated size exceeds ``max_bytes``."""

    ENTRY_BYTES = 150

    def __init__(
        self, compute: Callable[[list[str]], Iterable], max_bytes: int = 80 << 20
    ) -> None:
        self.compute, self.max_bytes = compute, max_bytes
        self.known: dict = {}
        self.size = 0

    def __call__(self, fragments: list[str]) -> list:
        if self.size > self.max_bytes:
            self.known, self.size = {}, 0
        misses = [fragment for fragment in fragments if fragment not in self.known]
        self.known.update(zip(misses, self.compute(misses)))
        self.size += self.ENTRY_BYTES * len(misses) + 4 * sum(map(len, misses))
        return list(map(self.known.__getitem__, fragments))


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, including the end, that are pre-token boundaries regardless of later text.

    These occur at the start of a whitespace run, between a letter and a comma or period, and between a single newline
    and a letter.
    """
    padded = np.concatenate(
        [np.full(3, ord(" "), np.uint8), data, np.zeros(1, np.uint8)]
    )
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]
    # In UTF-8, non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    after_space = (
        is_space(prev1) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_letter = ((padded | 0x20) >= ord("a")) & ((padded | 0x20) <= ord("z"))
    split_mask = is_space(current) & ~after_space
    split_mask[1:] |= split_mask[:-1] & (prev1[1:] == ord("\n")) & is_letter[4:]
    return split_mask | (
        is_letter[2:-1] & ((current == ord(",")) | (current == ord(".")))
    )


def _is_splittable(spec: dict) -> bool:
    """Return whether this is a byte-level or word-level tokenizer for which ``_safe_split_mask`` is valid."""
    for token in spec["added_tokens"]:
        has_split_point = _safe_split_mask(
            np.frombuffer(b"a" + token["content"].encode(), np.uint8)
        ).any()
        if has_split_point or any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            return False
    normalizers = _stage_steps(spec["normalizer"], "normalizers")
    match _stage_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": pattern,
            },
            {"type": "ByteLevel"},
        ]:
            return pattern == {"Regex": WORD_PATTERN} and all(
                step in LOCAL_NORMALIZERS for step in normalizers
            )
    return False


def _validated_merge_ranks(
    model: dict, tokenizer: Tokenizer
) -> dict[bytes, int] | None:
    """Map token bytes to ids for a byte-level BPE model, or return ``None`` if the ids are not valid merge ranks."""
    # Printable bytes map to themselves; the rest map to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(zip(printable, printable)) | dict(
        enumerate(sorted(set(range(256)) - set(printable)), 256)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    all_round_trip = all(
        [piece.value for piece in tokenizer.model.tokenize(token)] == [token]
        for token in tokens
    )
    if model.get("ignore_merges") or ids != sorted(set(ids)) or not all_round_trip:
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _stage_steps(stage: dict | None, field: str) -> list[dict]:
    return stage.get(field, [stage]) if stage else []
