"""Token ids of whole texts from a public tokenizer file.

Tokenizers that drop white space treat every stretch between white space on
its own, so each distinct stretch is encoded once per worker and looked up
afterwards.  Tokenizers that keep white space encode each text as it is.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Timer

import numpy as np

from spotgrid.llm.tables import release_memory

#: Punctuation that never joins the word before it; an apostrophe can.
PUNCTUATION = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
#: First bytes of the combining marks that join Latin letters, U+0300 to U+036F.
MARK_BYTES = (b"\xcc", b"\xcd")
#: Seconds without a task after which a worker lets go of its encoder.
IDLE_SECONDS = 5
#: Most stretches a worker remembers; it starts afresh beyond that.
REMEMBERED = 400_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, a few MB, which travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts without adding special tokens; null counts as empty."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(spec)
        self._model = self._tokenizer.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._special = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[bytes, bytes] = {}
        apart = self._plain(["in", "on."])
        self._by_stretch = self._plain([" in \n\t on. "])[0] == apart[0] + apart[1]
        probes = ["Enderea", "onété", "thinon", "ÉTION"]
        self._by_word = self._by_stretch and [self._word(p) for p in probes] == self._plain(probes)

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _word(self, letters: str) -> bytes:
        """One run of letters straight through the model, without the splitting in front of it."""
        word = letters.lower()
        if not word.isascii():
            word = self._bytes.pre_tokenize_str(word)[0][0]
        return array("I", [t.id for t in self._model.tokenize(word)]).tobytes()

    def _learn(self, stretches: set[bytes]) -> None:
        """Encode stretches not met before; most are a word and perhaps punctuation."""
        known, rest = self._known, []
        for stretch in stretches:
            word = stretch.rstrip(PUNCTUATION)
            if not self._by_word or not (word.isalpha() or plain_letters(word.decode())):
                rest.append(stretch)
                continue
            if (ids := known.get(word)) is None:
                ids = known[word] = self._word(word.decode())
            if len(word) < len(stretch):
                end = stretch[len(word):]
                if (after := known.get(end)) is None:
                    after = known[end] = self._plain([end.decode()])[0]
                known[stretch] = ids + after
        known.update(zip(rest, self._plain([s.decode() for s in rest])))

    def _stretches(self, text: str) -> list[bytes]:
        raw = text.encode()
        # Case makes no difference, except where it would complete a special token or where
        # a small letter, unlike its capital, forms one character with the mark after it.
        if self._by_word and not any(lead in raw for lead in MARK_BYTES):
            lower = raw.lower()
            if not any(token in lower for token in self._special):
                raw = lower
        return raw.split()

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """Ids of each text, followed by ``end_id``, as unsigned 32-bit numbers."""
        end = np.array([end_id], "<u4").tobytes()
        if not self._by_stretch:
            return [np.frombuffer(ids + end, "<u4") for ids in self._plain([t or "" for t in texts])]
        known, found = self._known, []
        for text in texts:
            stretches = self._stretches(text or "")
            if len(known) > REMEMBERED:
                known.clear()
            if new := set(stretches).difference(known):
                self._learn(new)
            found.append(np.frombuffer(b"".join(map(known.__getitem__, stretches)) + end, "<u4"))
        return found


def plain_letters(text: str) -> bool:
    """Whether these are letters only, and still so, composed, in lower case."""
    return text.isalpha() and unicodedata.is_normalized("NFC", text) and "\u03a3" not in text and text.lower().isalpha()


_held: dict[str, Encoder] = {}
_idle: list[Timer] = []


def _let_go() -> None:
    _held.clear()
    release_memory()


@contextmanager
def encoder(spec: str) -> Iterator[Encoder]:
    """The worker's encoder for this tokenizer.

    It stays for tasks that follow soon, with the stretches it has learnt, and
    leaves its memory to other work after that.
    """
    while _idle:
        _idle.pop().cancel()
    found = _held.get(spec) or Encoder(spec)
    _held.clear()
    _held[spec] = found
    try:
        yield found
    finally:
        timer = Timer(IDLE_SECONDS, _let_go)
        timer.daemon = True
        timer.start()
        _idle.append(timer)
