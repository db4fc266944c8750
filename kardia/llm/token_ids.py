"""Token ids of whole texts with a byte-level BPE vocabulary of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

# A space after white space can belong to the token before it; such texts are encoded whole.
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CACHE_ENTRIES, _CACHED_LENGTH = 1_000_000, 48


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content, to be sent to the tasks; by default the 50k
    byte-level BPE file in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers.

    Byte-level BPE never joins characters across the start of a space that follows a
    printing character, so a text is the sequence of its space-led words, and each
    distinct word is encoded once and remembered.  Names of special tokens that stand in
    a text are ordinary text.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> Iterable[bytes]:
        for found in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False):
            yield np.array(found.ids, dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _SPACE_AFTER_SPACE.search(text):
            return next(iter(self._encode([text])))
        first, *others = text.split(" ")
        head = next(iter(self._encode([first]))) if first else b""
        known = self._known
        try:
            return head + b"".join(map(known.__getitem__, others))
        except KeyError:
            pass
        if len(known) > _CACHE_ENTRIES:
            known.clear()
        missing = [w for w in dict.fromkeys(others) if w not in known]
        fresh = dict(zip(missing, self._encode([" " + w for w in missing]), strict=True))
        known.update((w, ids) for w, ids in fresh.items() if len(w) <= _CACHED_LENGTH)
        return head + b"".join([fresh[w] if w in fresh else known[w] for w in others])


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return TextEncoder(vocabulary)
