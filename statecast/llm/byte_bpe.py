"""Byte-level BPE vocabulary files and the token ids of whole texts.

The file is the JSON of the ``tokenizers`` library. Workers open it themselves, so its
path must be valid on every machine; by default it is ``byte_bpe_50k.json`` in the folder
that the environment variable ``TOKENIZER_DIR`` names there.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import tiktoken

#: The split into pieces that no merge crosses, as byte-level BPE files of this kind expect it.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write a byte as its Latin-1 letter, or from U+0100 on if that is not printable."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(token: str) -> bytes:
    letters = _byte_of_letter()
    return bytes(letters[c] for c in token)


@lru_cache(maxsize=2)
def load(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """Ids of the tokens, merges in rank order, and ids of the special tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ids = {token_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    return ids, [(token_bytes(a), token_bytes(b)) for a, b in merges], special


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    ids, _, special = load(path)
    return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ids, special_tokens=special)


def encode_texts(texts: Iterable[str | None], path: str | None = None) -> list[np.ndarray]:
    """Ids of each text as unsigned 32-bit integers; a null text has none."""
    encoding = _encoding(vocabulary_file(path))
    none = np.zeros(0, dtype=np.uint32)
    return [encoding.encode_to_numpy(t, allowed_special="all") if t else none for t in texts]
