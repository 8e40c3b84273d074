"""Encode whole texts with a public tokenizer, each distinct word only once.

Both kinds of vocabulary used here never join text across a space that a non-space
character follows, so the ids of a text are the ids of its space-separated pieces in order.
Marks after a word are pieces of their own.  Pieces repeat a lot; their ids are kept, and only new pieces reach the tokenizer.
"""

import os
import re
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

#: Pieces that a worker keeps (some 100 MB; an executor can have more workers than cores).  When half of them are new,
#: those not met again since are let go.
KEPT_PIECES = 500_000

#: A space before more white space: such a run has to stay in one piece.
_SPACE_RUN = re.compile(r" \s")
_BEFORE_WORD = re.compile(r"(?= \S)")

#: First bytes of white space in UTF-8, and the white space of several bytes as numbers of three bytes.
_WHITE = [c.encode() for c in map(chr, range(0x3001)) if c.isspace()]
_WHITE_FIRST = np.isin(np.arange(256), [c[0] for c in _WHITE])
_WHITE_WIDE = np.array([int.from_bytes(c.ljust(3, b"\0")) for c in _WHITE if len(c) > 1])

#: ASCII marks that no special token has after a letter.  Every vocabulary used here parts letters from marks that follow them.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~"
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_IS_MARK = np.isin(np.arange(256), list(MARKS.encode()))
_IS_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_IS_LATIN_END = np.isin(np.arange(256), [c.encode()[1] for c in map(chr, range(0xC0, 0x100)) if _LATIN.fullmatch(c)])

_encoders: dict[tuple[str, bool], "PieceEncoder"] = {}


def piece_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces begin in the UTF-8 bytes of some texts.

    A piece begins with each text, at each space that a non-space character follows, at marks after a Latin letter, and
    around a single line end between a letter or mark and a letter.  ``ends`` has 0 and the end of each text.
    """
    begins = np.zeros(len(data) + 1, dtype=bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    following = data[spaces + 1]
    white = _WHITE_FIRST[following]
    wide = np.flatnonzero(white & (following >= 0x80))
    if len(wide):
        a, b, c = (data.take(spaces[wide] + k, mode="clip").astype(np.int64) for k in (1, 2, 3))
        white[wide] = np.isin(a << 16 | b << 8 | np.where(a < 0xE0, 0, c), _WHITE_WIDE)
    begins[spaces[~white]] = True
    letter = _IS_LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & _IS_LATIN_END[data[1:]]
    mark = _IS_MARK[data]
    begins[1:-1] |= letter[:-1] & mark[1:]
    lines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    lines = lines[(letter | mark)[lines - 1] & _IS_LETTER[data[lines + 1]] & ~np.isin(lines, ends) & ~np.isin(lines + 1, ends)]
    begins[lines] = begins[lines + 1] = True
    filled = np.diff(ends) > 0
    last = ends[1:][filled] - 1
    begins[last[data[last] == ord(" ")]] = False  # nothing follows the last character of a text
    begins[ends[:-1][filled]] = True
    return np.flatnonzero(begins[:-1])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of vocabulary ``name`` in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    With ``spans`` the character span of each token is found as well.
    """

    def __init__(self, path: str, spans: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize  # looking the model up costs more than a word
        self.spans = spans
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.drops_space, self.lowers = ids(" a") == ids("a"), ids("A") == ids("a")
        # The model reads each byte as one character of this alphabet, in which ASCII letters and marks stay as they are.
        latin = [c for c in map(chr, range(128, 256)) if _LATIN.fullmatch(c)]
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        self.space, *others = [alphabet.pre_tokenize_str(c)[0][0] for c in (" ", *latin)]
        self.alphabet = str.maketrans(dict(zip(latin, others)))

    def _plain_ids(self, piece: str) -> bytes | None:
        """The ids of Latin letters or of marks, perhaps after a space, straight from the model; None for any other piece."""
        word = piece[1:] if piece[0] == " " else piece
        if not word.isascii():
            if not _LATIN.fullmatch(word):
                return None
            word = (word.lower() if self.lowers else word).translate(self.alphabet)
        elif word.isalpha():
            word = word.lower() if self.lowers else word
        elif not word or word.strip(MARKS):
            return None
        tokens = self.tokenize(word if self.drops_space or piece[0] != " " else self.space + word)
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _learn(self, pieces: Iterable[str]) -> None:
        if len(self.known) > KEPT_PIECES // 2:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        new = [p for p in pieces if p not in known]
        if older:
            known.update((p, older[p]) for p in new if p in older)
            new = [p for p in new if p not in known]
        if not self.spans:
            found = [self._plain_ids(p) for p in new]
            known.update((p, ids) for p, ids in zip(new, found) if ids is not None)
            new = [p for p, ids in zip(new, found) if ids is None]
        for first in range(0, len(new), 10_000):
            part = new[first : first + 10_000]
            if self.spans:
                found = self.tokenizer.encode_batch(part, add_special_tokens=False)
                self.known.update((p, np.array(e.offsets, dtype="<i4").tobytes()) for p, e in zip(part, found))
            else:
                found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
                self.known.update((p, np.array(e.ids, dtype="<u4").tobytes()) for p, e in zip(part, found))

    @staticmethod
    def pieces(text: str) -> list[str]:
        """The text cut before each space that a non-space character follows."""
        if _SPACE_RUN.search(text):
            return _BEFORE_WORD.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + p for p in rest]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        return self.encode_column(pa.array(texts, pa.large_string()))

    def encode_column(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of a column of large strings without nulls.

        Python sees each distinct piece of the column once; the rest is done on whole arrays.
        """
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first, ends = int(ends[0]), ends - ends[0]
        if not ends[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=int(ends[-1]), offset=first)
        starts = piece_starts(data, ends)
        offsets = np.append(starts, len(data))
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        distinct, places = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
        self._learn(distinct)
        found = [self.known[p] for p in distinct]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        tokens = sizes[places]
        after = np.cumsum(tokens)
        shift = (np.cumsum(sizes) - sizes)[places] - (after - tokens)
        ids = np.frombuffer(b"".join(found), dtype="<u4")[np.repeat(shift, tokens) + np.arange(after[-1])]
        bounds = np.append(0, after)[np.searchsorted(starts, ends)].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def token_spans(self, text: str) -> np.ndarray:
        """First and last-plus-one character of each token, as rows of two."""
        pieces = self.pieces(text)
        self._learn(set(pieces))
        found = [self.known[p] for p in pieces]
        spans = np.frombuffer(b"".join(found), dtype="<i4").reshape(-1, 2).astype(np.int64)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        tokens = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 8
        return spans + np.repeat(np.cumsum(lengths) - lengths, tokens)[:, None]


def encoder(path: str, spans: bool = False) -> PieceEncoder:
    """The encoder of this worker for ``path``, made once and used by all its tasks."""
    if (path, spans) not in _encoders:
        _encoders[path, spans] = PieceEncoder(path, spans)
    return _encoders[path, spans]
