r"""Pre-tokenization for byte-level BPE: split texts into pieces that are merged independently.

The splits match the standard GPT-2 pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed for a whole batch at once, from the classes of adjacent characters.
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, OTHER, WHITE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
BLANK, APOSTROPHE = b" '"


class Pretokenizer:
    def __init__(self, special_tokens: Collection[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._classes = np.full(0x110000, -1, np.int8)
        self._classes_of(np.arange(256))

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by cached `tokenizers` lookups, as Unicode versions differ on recent characters."""
        for code_point in np.unique(
            code_points[self._classes[code_points] < 0]
        ).tolist():
            matches_class = [
                len(self._splitter.pre_tokenize_str(probe + chr(code_point))) == 1
                for probe in "a1!"
            ]
            self._classes[code_point] = [*matches_class, True].index(True)
        return self._classes[code_points]

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = self._classes[:256][data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classes_of(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if self._special is None:
            return []
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        return [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(data, start, end)
        ]

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return piece offsets for flattened UTF-8 texts. A special token is one piece and acts as a text boundary."""
        special_spans = self._special_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[np.array(special_spans, np.int64)] = True

        # Split where the character class changes, but keep a single leading space with the following word.
        classes = self._byte_classes(data)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = (classes[1:] != classes[:-1]) & (data[:-1] != BLANK)

        # Split before the last character of a whitespace run that is followed by more text.
        is_whitespace = classes == WHITE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        for _ in range(2):
            last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
        is_split[last_whitespace] = True
        is_split |= is_boundary

        apostrophes = np.flatnonzero((data == APOSTROPHE) & is_split[:-1])
        for suffix in CONTRACTIONS:
            starts = apostrophes
            for step, letter in enumerate(suffix, 1):
                starts = starts[~is_boundary[starts + step]]
                starts = starts[data[starts + step] == letter]
            is_split[starts + 1], is_split[starts + 1 + len(suffix)] = False, True

        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return np.flatnonzero(is_split)
