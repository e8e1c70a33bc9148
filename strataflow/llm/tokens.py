"""Token ids of whole texts with a public tokenizer, each distinct word encoded once per task."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as tokenizers see it, which differs from Python's by a few control characters.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: A text has the same ids as these pieces: tokenizers that split at white space keep at most one leading space with a word.
PIECES = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")

#: Without a space before other white space or the end, a text may simply be cut before each space.
LOOSE_SPACE = re.compile(f" (?:[{SPACE}]|\\Z)")

#: Distinct words remembered per worker; about 200 bytes each.
MOST_WORDS = 400_000
LONGEST_WORD = 64

#: Words of these letters and marks are handed to the tokenizer's model directly.  Each letter or mark is normalised
#: by itself.  There is no apostrophe, as some tokenizers split contractions, and no <, which begins their special tokens.
LETTERS, SIGNS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff", "!-&(-/:;=-@\\[-`{-~"
PLAIN = re.compile(f"[{LETTERS}{SIGNS}]+(?:\n[{LETTERS}{SIGNS}]+)*")
RUNS = re.compile(f" ?[{LETTERS}]+| ?[{SIGNS}]+|\n")

#: What a tokenizer must treat alike in words and in whole texts, or its words are never handed over directly.
PROBE = "A word, ÉTÉ über!? (see)\nFoo.\nBar&&& x--y [z] Straße... **ok** a_b don"


def numbered(values: pa.Array) -> tuple[list[str], pa.Array]:
    """The distinct strings among ``values`` and each value's place among them."""
    found = values.dictionary_encode()
    return found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices


def joined(values: Iterable[bytes], places: pa.Array, bounds: np.ndarray) -> list[bytes]:
    """The values at ``places`` one after another, cut at ``bounds``."""
    chosen = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(list(values), pa.binary()).take(places))
    return pc.binary_join(chosen, b"").to_numpy(zero_copy_only=False).tolist()


class WordTokenizer:
    """Encodes texts to little-endian ids of one width by looking up their words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self.spaced: dict[str, bytes] = {}  # ids of a word with a space before it
        self.ids = [np.array([k], self.kind).tobytes() for k in range(self.vocabulary)]
        self.forms = {ord(c): self._form(c) for c in map(chr, range(256)) if c in " \n" or PLAIN.fullmatch(c)}
        special = any(PLAIN.fullmatch(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.direct = not special and self._direct(PROBE.split(" ")) == self._encode_each([" " + w for w in PROBE.split(" ")])

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """The ids of every text followed by ``end``; null is an empty text."""
        starts, rests = [], []
        for text in texts:
            if text and LOOSE_SPACE.search(text):
                starts.append(b"".join(self._encode_each(PIECES.findall(text))))
                rests.append(None)
            else:
                first, space, rest = (text or "").partition(" ")
                starts.append(first)
                rests.append(rest if space else None)
        plain = [k for k, first in enumerate(starts) if isinstance(first, str)]
        for k, ids in zip(plain, self._encode_each([starts[k] for k in plain]), strict=True):
            starts[k] = ids
        rows = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        words, places = numbered(rows.flatten())
        found = [*map(self.spaced.get, words)]
        unknown = [k for k, ids in enumerate(found) if ids is None]
        new = [words[k] for k in unknown]
        full = len(self.spaced) + len(new) > MOST_WORDS  # common words came early and stay
        for k, word, ids in zip(unknown, new, self._learn(new), strict=True):
            found[k] = ids
            if not full and len(word) <= LONGEST_WORD:  # longer ones are rarely seen again, and of any size
                self.spaced[word] = ids
        bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(rows), 0)))
        last = np.array([end], self.kind).tobytes()
        return [start + rest + last for start, rest in zip(starts, joined(found, places, bounds), strict=True)]

    def _encode_each(self, pieces) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(pieces), add_special_tokens=False)
        return [np.array(f.ids, self.kind).tobytes() for f in found]

    def _form(self, character: str) -> str:
        """The character as the tokenizer's model sees it; empty if it only separates words."""
        if self.tokenizer.normalizer:
            character = self.tokenizer.normalizer.normalize_str(character)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(character) if self.tokenizer.pre_tokenizer else [(character, None)]
        return "".join(piece for piece, _ in pieces)

    def _direct(self, words: list[str]) -> list[bytes]:
        """The ids of each plain word with a space before it: those of its runs of letters and of marks."""
        model, ids, forms, spaced = self.tokenizer.model.tokenize, self.ids, self.forms, self.spaced
        runs, places = numbered(pa.array(RUNS.findall(" ".join(["", *words])), pa.large_string()))
        known = {"": b""}  # a run's form is encoded once, whatever stands around it
        encoded = []
        for run in runs:
            form = run.translate(forms)
            if form not in known:
                found = spaced.get(run[1:]) if run[0] == " " else None
                known[form] = found or b"".join([ids[token.id] for token in model(form)])
            encoded.append(known[form])
        leads = np.array([run[0] == " " for run in runs], bool)[places]
        return joined(encoded, places, np.append(np.flatnonzero(leads), len(leads)))

    def _learn(self, new: list[str]) -> list[bytes]:
        """The ids of words not seen before, many in one text, since a call costs more than a word."""
        plain = [w for w in new if len(w) <= LONGEST_WORD and PLAIN.fullmatch(w)] if self.direct else []
        learnt = dict(zip(plain, self._direct(plain), strict=True))
        others = [w for w in new if w not in learnt]
        for at in range(0, len(others), 2000):
            part = others[at : at + 2000]
            found = self.tokenizer.encode(" " + " ".join(part), add_special_tokens=False)
            begins = np.cumsum([0, *(len(w) + 1 for w in part)])
            cuts = np.searchsorted([begin for begin, _ in found.offsets], begins) * self.kind.itemsize
            ids = np.array(found.ids, self.kind).tobytes()
            learnt.update(zip(part, map(ids.__getitem__, map(slice, cuts[:-1].tolist(), cuts[1:].tolist())), strict=True))
        return [learnt[w] for w in new]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file, so later tasks find its words already encoded."""
    return WordTokenizer(path)
