"""Cut texts into words that a BPE tokenizer encodes independently of each other.

A text is cut before every space or line feed that follows a character other than white
space, and before a sentence mark that follows a letter or digit. Byte-level and word-end BPE
never form a token across such a cut, so the ids of a text are the ids of its words, one after
the other, and a word needs encoding only once. Special tokens must not hold sentence marks.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Where the plain cut (before every space and line feed) would fall inside a run of white space.
INSIDE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}][ \n]"
CUT = re.compile(r"(?<!\s)(?=[ \n])|(?<=[^\W_])(?=[,.;:!?])")
MARK_AFTER_WORD = r"([\p{L}\p{N}])([,.;:!?])"


def _free_mark(texts: pa.Array) -> str:
    """A character that occurs in none of the texts."""
    code = 0
    while pc.any(pc.match_substring(texts, chr(code))).as_py():
        code = code + 1 if code != 0xD7FF else 0xE000
    return chr(code)


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``(distinct words, word number at every position, first position of each text and the end)``.

    The words of a text, joined, are that text; an empty text is one empty word."""
    mark = _free_mark(texts)
    marked = pc.replace_substring(pc.replace_substring(texts, " ", mark + " "), "\n", mark + "\n")
    marked = pc.replace_substring_regex(marked, MARK_AFTER_WORD, rf"\1{mark}\2")
    runs = pc.match_substring_regex(texts, INSIDE_RUN)
    if pc.any(runs).as_py():
        careful = [CUT.sub(mark, t.as_py()) for t in texts.filter(runs)]
        marked = pc.replace_with_mask(marked, runs, pa.array(careful, marked.type))
    words = pc.split_pattern(marked, mark)
    coded = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy()
    return coded.dictionary, coded.indices.to_numpy(), offsets - offsets[0]


def spread(values: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs that ``codes`` point to; run k has ``lengths[k]`` of the ``values``.
    Also returns where each run ends in the result."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[codes]
    ends = np.cumsum(taken)
    total = int(ends[-1]) if len(ends) else 0
    index = np.ones(total, np.int64)
    some = taken > 0
    first = (ends - taken)[some]
    begin, size = starts[codes][some], taken[some]
    if len(first):
        index[first[0]] = begin[0]
        index[first[1:]] = begin[1:] - (begin[:-1] + size[:-1] - 1)
    return values[np.cumsum(index)] if total else values[:0], ends
