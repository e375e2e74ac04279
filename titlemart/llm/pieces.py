"""Regex pre-tokenization: split texts into the pieces that a byte-level tokenizer encodes independently.

Letter and digit classification depends on the Unicode version, which may differ between the ``regex`` package used for
splitting and the tokenizer libraries. Where ``regex`` and ``tokenizers`` disagree on a character, it is replaced during
matching with a placeholder from the category that ``tokenizers`` assigns to it.
"""

import sys
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

from titlemart.llm import arrays

# Placeholders classified as a letter, a digit and neither in every Unicode version.
_LETTER, _DIGIT, _NEITHER = "一", "0", "\ue000"
_SURROGATES = range(0xD800, 0xE000)


class RegexSplitter:
    """Splits texts into the matches of a pattern. Built once on the driver and serialized to the tasks."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The pattern may have only non-capturing groups")
        self._stand_ins = _stand_ins()
        self._disputed = f"[{_NEITHER}{''.join(map(chr, self._stand_ins))}]"

    def split(self, texts: pa.StringArray) -> arrays.WordBatch:
        """Split texts into pieces. The texts must be non-null."""
        needs_substitution = pc.match_substring_regex(texts, self._disputed).to_pylist()
        matches = [
            pa.array(pieces, pa.string())
            for pieces in map(self._matches, texts.to_pylist(), needs_substitution)
        ]
        lengths = np.array([len(pieces) for pieces in matches])
        pieces = pa.concat_arrays(matches).dictionary_encode()
        rows = np.arange(len(texts)).repeat(lengths)
        return arrays.WordBatch(
            pieces.dictionary, pieces.indices.to_numpy(), rows, lengths
        )

    def _matches(self, text: str, needs_substitution: bool) -> list[str]:
        if needs_substitution:
            return [
                text[slice(*match.span())]
                for match in self._pattern.finditer(text.translate(self._stand_ins))
            ]
        return self._pattern.findall(text, concurrent=False)


@cache
def _stand_ins() -> dict[int, str]:
    """Return a placeholder for each code point whose letter or digit classification differs between the packages."""
    all_chars = "".join(
        map(
            chr,
            chain(
                range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
            ),
        )
    )
    actual, expected = {}, {}
    for category, placeholder in ((r"\p{L}", _LETTER), (r"\p{N}", _DIGIT)):
        actual |= dict.fromkeys(regex.findall(category, all_chars), placeholder)
        expected |= dict.fromkeys(
            normalizers.Replace(Regex(f"[^{category}]+"), "").normalize_str(all_chars),
            placeholder,
        )
    return {
        ord(char): expected.get(char, _NEITHER)
        for char, _ in sorted(actual.items() ^ expected.items())
    }
