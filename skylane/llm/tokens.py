"""Token ids of whole texts, word by word.

Byte-pair merges never cross from one word into the white space after it, so a word has
the same ids wherever it stands. Each worker encodes a word once and looks it up later.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Ids in files and in results are little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")
#: Words that a worker remembers before it starts anew, and the longest of them.
MEMORY, LONGEST = 1_500_000, 100
#: Where more than one blank meets, how it is cut depends on what follows. All that Unicode calls white space.
BLANK = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
UNEVEN = rf"{BLANK}{BLANK}|{BLANK}\z|\x00"
#: One piece for a byte-level tokenizer, with or without a mark behind it, which is a piece of its own.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
PLAIN = re.compile(f"( ?[{LETTERS}]+)([.,]?)")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with a tokenizers file. Where a text has the name of a special token, it gets
    that token's id, or with ``names_as_text`` the ids of the name's letters: then no text can end
    a document or start one."""

    def __init__(self, path: str, names_as_text: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = names_as_text
        self.names = [] if names_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        #: How a byte-level tokenizer writes blanks and letters in its vocabulary; None for others.
        self.written = None
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str
        if self.tokenizer.normalizer is None and [p for p, _ in pieces(" ab, \u00e9.")] == ["\u0120ab", ",", "\u0120\u00c3\u00a9", "."]:
            self.written = {ord(c): pieces(c)[0][0] for c in map(chr, range(0x250)) if re.match(f"[ {LETTERS}]", c)}

    def _learn_plain(self, words: list[str]) -> dict[str, bytes]:
        """The ids of those new words that are a blank, letters and a mark. They need not be cut into pieces."""
        found, tokenize, known = {}, self.tokenizer.model.tokenize, self.known
        marks = {m: b"".join(t.id.to_bytes(4, "little") for t in tokenize(m)) for m in ".,"} | {"": b""}
        for word in words:
            if plain := PLAIN.fullmatch(word):
                stem, mark = plain.groups()
                ids = known.get(stem) or found.get(stem)
                if ids is None:
                    ids = b"".join([t.id.to_bytes(4, "little") for t in tokenize(stem.translate(self.written))])
                found[word] = ids + marks[mark]
        return found

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of new words. One call encodes many words and says which id is whose."""
        found = self._learn_plain(words) if self.written else {}
        words = [w for w in words if w not in found]
        for k in range(0, len(words), 1000):
            part = words[k:k + 1000]
            encoded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, ID)
            ends = np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(part)), "right")
            raw, start = ids.tobytes(), 0
            for word, end in zip(part, (ends * ID.itemsize).tolist()):
                found[word] = raw[start:end]
                start = end
        return found

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text behind the other, and each text's number of ids."""
        if len(self.known) > MEMORY:
            self.known.clear()
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, UNEVEN)
        for name in self.names:
            whole = pc.or_(whole, pc.match_substring(texts, name))
        cut = pc.if_else(whole, "", texts)
        for blank in " ", "\n":
            cut = pc.replace_substring(cut, blank, f"\0{blank}")
        cut = pc.split_pattern(cut, "\0")
        coded = cut.flatten().dictionary_encode()
        words, numbers = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        new = [w for w in words if w not in self.known]
        self.known.update(self._learn(new))
        parts = [self.known[w] for w in words]
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // ID.itemsize
        begins, n = np.cumsum(sizes) - sizes, sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = np.frombuffer(b"".join(parts), ID)[np.repeat(begins[numbers] - ends[:-1], n) + np.arange(ends[-1])]
        ends = ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        rest = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(rest):
            pieces = np.split(ids, ends[1:-1])
            for k in rest.tolist():
                pieces[k] = np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, ID)
            return np.concatenate(pieces), np.array(list(map(len, pieces)))
        return ids, np.diff(ends)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        if not texts:
            return []
        ids, sizes = self.encode_column(pa.array(texts, pa.string()))
        raw, ends = ids.tobytes(), (np.cumsum(sizes) * ID.itemsize).tolist()
        return [raw[start:end] for start, end in zip([0, *ends], ends)]


@functools.lru_cache(maxsize=2)
def encoder(path: str, names_as_text: bool = False) -> Encoder:
    """One encoder per file and worker process."""
    return Encoder(path, names_as_text)
