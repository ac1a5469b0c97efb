"""Fast, exact encoding of texts with a public tokenizer.

The ``tokenizers`` library spends most of its time finding word borders and tracking
offsets.  Both supported kinds of file (byte-level BPE and BPE with word ends) encode
a word, a run of punctuation and whatever stands between two spaces independently of
their surroundings, so each such part is encoded once and remembered.
"""

from __future__ import annotations

import hashlib
import re
import string
import sys
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

from wareflow.llm.shared import WORD_HASHES

# Letters whose encoding needs neither Unicode normalisation nor context.
LATIN = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())

# A text as parts that are encoded alike wherever they stand: plain words, plain
# punctuation, single line breaks, and otherwise all up to the next space that
# follows a non-space character.
PART = re.compile(
    rf" ?[{LATIN}]+(?=[ .,;:!?\n]|\Z)"
    rf"| ?[.,;:!?]+(?=[ \n{LATIN}]|\Z)"
    rf"|\n(?=[{LATIN}])"
    r"|[\s\S]+?(?:(?<=\S)(?= )|\Z)")
PLAIN_WORD = re.compile(f" ?[{LATIN}]+")


WHITE_SPACE_BEFORE_SPACE = re.compile(r"\s ")


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class Remembered(dict):
    """Maps texts to what ``work`` makes of them, and remembers up to ``most`` short ones.

    When half as many are new since the last time, those that were not used since are
    forgotten, so memory stays bounded and frequent texts stay."""

    def __init__(self, work: Callable[[str], bytes], most: int):
        super().__init__()
        self.work, self.most = work, most
        self.older: dict[str, bytes] = {}

    def clear(self) -> None:
        super().clear()
        self.older = {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.pop(text, None) or self.work(text)
        if len(text) <= 64:
            if len(self) >= self.most // 2:
                older = dict(self)
                self.clear()
                self.older = older
            self[text] = found
        return found


class TextEncoder:
    """Encodes texts to token ids as little-endian unsigned 32-bit integers.

    As in the library's own calls, the strings of special tokens that a text holds become
    those tokens.  What stands between two spaces is looked up as a whole, and in parts if it
    is new; ``most`` bounds how many of either are remembered.
    """

    def __init__(self, tokenizer_json: str, most: int = 200_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        added = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.special_ids = {text: number.to_bytes(4, "little") for text, number in added.items()}
        self.parts, self.chunks = Remembered(self._part, most), Remembered(self._chunk, most)
        self.surface = str.maketrans({c: self._surface(c) for c in LATIN} | {" ": self._surface(" a")[:-1]})

    def clear(self) -> None:
        """Forget all parts."""
        self.parts.clear()
        self.chunks.clear()

    def _surface(self, text: str) -> str:
        """``text`` in the alphabet of the tokenizer's vocabulary."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _word(self, word: str) -> bytes:
        return _packed([t.id for t in self.model.tokenize(word.translate(self.surface))])

    def _part(self, part: str) -> bytes:
        if PLAIN_WORD.fullmatch(part):
            return self._word(part)
        return _packed(self.tokenizer.encode(part, add_special_tokens=False).ids)

    def _all_parts(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, PART.findall(text)))

    def _chunk(self, chunk: str) -> bytes:
        chunk = " " + chunk
        return self._word(chunk) if PLAIN_WORD.fullmatch(chunk) else self._all_parts(chunk)

    def _ordinary(self, text: str) -> bytes:
        if WHITE_SPACE_BEFORE_SPACE.search(text):  # a run of white space is encoded as one
            return self._all_parts(text)
        first, *rest = text.split(" ")
        return self._all_parts(first) + b"".join(map(self.chunks.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``; a null text is encoded as an empty one."""
        out, start, text = [], 0, text or ""
        for found in self.special.finditer(text):
            out += [self._ordinary(text[start : found.start()]), self.special_ids[found[0]]]
            start = found.end()
        return b"".join([*out, self._ordinary(text[start:])])


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a tokenizer file's content, shared by all tasks of one worker."""
    WORD_HASHES.clear()  # a worker that goes on to encode needs that memory
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(tokenizer_json)
    return _ENCODERS[key]
