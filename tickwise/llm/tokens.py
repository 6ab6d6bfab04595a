"""Exact token ids of whole texts by a stored tokenizer, at a fraction of its usual cost.

Where a tokenizer drops white space, the ids of a text are those of its words one after the
other. White space is then a safe boundary to cut a text of any length, and a word that
comes again needs no second encoding. Other tokenizers get each text whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np

#: Words whose ids a worker keeps from one batch to the next. Others are encoded again in each batch.
KEPT_WORDS = 1_000_000
#: Texts are encoded in batches of about this many bytes, whatever their number; a longer text is cut.
BATCH_BYTES = 1 << 20
_MARK = "|"
#: Punctuation that may end a word and is encoded apart from it.
_TAIL = b".,;:!?*$%&#)"


class Encoder:
    """Turns texts into values, one for each word or whole text: its ids as little-endian
    unsigned 32-bit integers, or just their number if ``lengths``.

    ``path`` is a tokenizer file: ``.json`` or ``.model``. No begin, end or other tokens are
    added and nothing is cut off; special strings inside texts are taken as by default.
    """

    def __init__(self, path: str, lengths: bool = False):
        self.lengths, self.known = lengths, {}
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: pieces.encode(texts, num_threads=1)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        blanks, a, b, both, mark = self._encode([" \t\n\r\x0b\x0c", "one", "two", "one \n\ttwo ", _MARK])
        self.by_word = not blanks and a + b == both and len(mark) == 1
        self.mark = mark[0]
        tails = [chr(c) for c in _TAIL] + ["!?***"]
        whole, alone = self._encode(["one" + t for t in tails]), self._encode(tails)
        self.tail = _TAIL if all(x == a + t for x, t in zip(whole, alone)) else b""

    def _cut(self, ids: list[int], mark: int = -1) -> list[bytes | int]:
        """The values of the runs of ids between marks."""
        array = np.array(ids, dtype="<u4")
        cuts = [-1, *np.flatnonzero(array == mark).tolist(), len(ids)] if mark >= 0 else [-1, len(ids)]
        if self.lengths:
            return [j - i - 1 for i, j in pairwise(cuts)]
        raw = array.tobytes()
        return [raw[4 * i + 4:4 * j] for i, j in pairwise(cuts)]

    def _word_values(self, words: Iterable[bytes]) -> dict[bytes, bytes | int]:
        """Values of distinct words. A thousand go into one text with a mark between them,
        which costs the tokenizer less; words that hold the mark go alone."""
        mark = _MARK.encode()
        plain = [w for w in words if mark not in w]
        groups = [plain[i:i + 1000] for i in range(0, len(plain), 1000)] + [[w] for w in words if mark in w]
        made = {}
        for group, ids in zip(groups, self._encode([b" | ".join(g).decode() for g in groups])):
            made.update(zip(group, self._cut(ids, self.mark if len(group) > 1 else -1), strict=True))
        return made

    def _new_values(self, words: set[bytes]) -> dict[bytes, bytes | int]:
        """Values of words that are not known yet. Many are a known word and its punctuation."""
        stems = {w: stem for w in words if len(stem := w.rstrip(self.tail)) < len(w) and stem[-1:].isalpha()} if self.tail else {}
        pieces = (words - stems.keys()).union(stems.values(), (w[len(stem):] for w, stem in stems.items()))
        made = self._word_values(pieces.difference(self.known))
        of = lambda piece: made[piece] if piece in made else self.known[piece]
        return made | {w: of(stem) + of(w[len(stem):]) for w, stem in stems.items()}

    def parts(self, texts: Iterable[bytes | None]) -> Iterator[tuple[int, list]]:
        """For each text, in UTF-8, in turn one or more pairs: its number, and the values of its
        next part. A null is an empty text. Parts are gathered into batches by their bytes."""
        batch: list[tuple[int, list[bytes]]] = []
        size = 0
        for i, text in enumerate(texts):
            raw, at = text or b"", 0
            while at == 0 or at < len(raw):
                to = raw.find(b" ", at + BATCH_BYTES) if self.by_word else -1
                piece = raw[at:to] if to >= 0 else raw[at:]
                batch.append((i, piece.split() if self.by_word else [piece]))
                at, size = at + len(piece) + 1, size + len(piece)
                if size >= BATCH_BYTES:
                    yield from self._values(batch)
                    batch, size = [], 0
        yield from self._values(batch)

    def _values(self, batch: list[tuple[int, list[bytes]]]) -> Iterator[tuple[int, list]]:
        if not self.by_word:
            yield from zip((i for i, _ in batch), map(self._cut, self._encode([t.decode() for _, (t,) in batch])))
            return
        found = [list(map(self.known.get, words)) for _, words in batch]
        partly = [i for i, values in enumerate(found) if None in values]
        new = {w for i in partly for w, value in zip(batch[i][1], found[i]) if value is None}
        made = self._new_values(new)
        for i in partly:
            found[i] = [made[w] if value is None else value for w, value in zip(batch[i][1], found[i])]
        if len(self.known) + len(made) <= KEPT_WORDS:
            self.known.update(made)
        yield from zip((i for i, _ in batch), found)


@cache
def encoder(path: str, lengths: bool = False) -> Encoder:
    """A worker's encoder, kept with its known words from task to task."""
    return Encoder(path, lengths)


def tokenizer_file(name: str, path: str | None = None) -> str:
    """``path``, or the file ``name`` in the folder that the variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
