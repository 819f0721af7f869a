"""Token ids of many texts at once.

Tokenizers never join what stands before a space with the word behind it, so a text's ids are those
of its words in turn. Arrow finds the distinct words of a block of texts; one search splits them all
into the parts that are tokenised by themselves, only parts that the worker hasn't met are tokenised,
and numpy lays out the ids. Two kinds of tokenizers are known here: those that drop white space, and
byte-level ones, for which a space belongs to its word. Others get whole texts.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Bytes of text laid out at once.
BLOCK = 1 << 21
#: Once a worker remembers so many parts of words, at under 200 bytes each, it starts anew with the next block.
REMEMBERED = 500_000
#: Letters that the tokenizer's model takes in one call, unless a single part is longer.
TOGETHER = 2000

#: Where byte-level tokenizers split a text, as their library defines it; a zero character ends the text.
BYTE_LEVEL = r" ?[\p{L}]+|\0|'s|'t|'re|'ve|'m|'ll|'d| ?[\p{N}]+| ?[^\s\p{L}\p{N}\0]+|\s+(?![^\s\0])|\s+"
#: A space that opens a word, and texts (for Arrow) in which some space doesn't.
_OPENING = regex.compile(r" (?=\S)")
_OTHER_SPACES = r" ([\s\x0B\x1C-\x1F\x{85}\pZ]|$)"
#: Where long texts may be cut, whatever the tokenizer.
_CUT = regex.compile(rb" (?=[0-9A-Za-z])")


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _gathered(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``ids`` one after the other, each given by its start and size."""
    ends = np.cumsum(sizes)
    return ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class _Parts(dict):
    """Numbers of parts of words. The ids of part ``n`` are ``ids[starts[n]:ends[n]]`` once ``tokenize`` has run; the mark is part 0, without ids."""

    def __init__(self, tokenizer: Tokenizer, model: dict, mark: str) -> None:
        self.model, self.letters, self.mark = tokenizer.model, _byte_letters(), mark
        # A letter that joins no other keeps parts apart, so that the model can take many in one call.
        alone = self.letters[0]
        whole = model.get("type") != "BPE" or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix") or model.get("ignore_merges")
        self.between = model["vocab"].get(alone) if mark == "\0" and not whole and sum(alone in token for token in model["vocab"]) == 1 else None
        self.forget()

    def forget(self) -> None:
        self.clear()
        self[self.mark] = 0
        self.new, self.ids, self.starts, self.ends = [], array("I"), array("I", [0]), array("I", [0])

    def __missing__(self, part: str) -> int:
        self.new.append(part)
        number = self[part] = len(self)
        return number

    def add(self, found: np.ndarray, sizes: np.ndarray, gap: int = 0) -> None:
        """Keep the ids of the next parts, which lie in ``found`` with ``gap`` ids behind each."""
        ends = len(self.ids) + np.cumsum(sizes + gap) - gap
        self.ids.frombytes(found.astype(np.uint32).tobytes())
        self.starts.frombytes((ends - sizes).astype(np.uint32).tobytes())
        self.ends.frombytes(ends.astype(np.uint32).tobytes())

    def tokenize(self) -> None:
        """Find the ids of the parts that were asked for and not met before."""
        calls = np.cumsum(np.fromiter(map(len, self.new), np.int64, len(self.new))) // TOGETHER
        firsts = np.flatnonzero(np.diff(calls, prepend=-1)).tolist()
        for first, end in zip(firsts, [*firsts[1:], len(self.new)], strict=False):
            parts = self.new[first:end]
            if self.between is None:
                found = [[t.id for t in self.model.tokenize(self.written(p))] for p in parts]
                self.add(np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found]))
            else:
                found = np.array([t.id for t in self.model.tokenize(self.written("\0".join(parts) + "\0"))], np.uint32)
                self.add(found, np.diff(np.flatnonzero(found == self.between), prepend=-1) - 1, 1)
        self.new = []

    def written(self, text: str) -> str:
        return text.encode().decode("latin-1").translate(self.letters)


class WordIds:
    def __init__(self, definition: str) -> None:
        """``definition`` is the JSON text of a tokenizer."""
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        #: Words with added tokens, or with characters that only Python takes for white space, aren't split here.
        self.odd = [*"\x1c\x1d\x1e\x1f", *(t["content"] for t in parts.get("added_tokens") or [])]
        splitter = parts.get("pre_tokenizer") or {}
        steps = splitter.get("pretokenizers") or [{}]
        changes = [n["type"] for n in (parts.get("normalizer") or {}).get("normalizers", [])]
        regular = not parts.get("truncation") and not parts.get("padding") and not parts["model"].get("dropout") and not any(" " in t["content"] for t in parts.get("added_tokens") or [])
        #: Splits words, each with a mark behind it, into the parts that are tokenised by themselves; None if only the tokenizer can tell.
        self.parts = None
        self.spaced = regular and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space") and not parts.get("normalizer")
        if self.spaced:
            self.parts = regex.compile(BYTE_LEVEL)
        elif regular and changes == ["NFC", "Replace", "Lowercase"] and steps[0].get("behavior") == "Removed" and steps[0].get("invert") and [s["type"] for s in steps[1:]] == ["ByteLevel"]:
            self.parts = regex.compile(rf"\n|{steps[0]['pattern']['Regex']}")
        #: The same for ASCII words, which need no tables of letters.
        self.plain = self.parts and re.compile(self.parts.pattern.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9"))
        self.mark = "\0" if self.spaced else "\n"
        self.known_parts = _Parts(self.tokenizer, parts["model"], self.mark)

    def _marked(self, words: pa.Array, before: str) -> str:
        """All words in one text, each between ``before`` and a mark."""
        if not len(words):
            return ""
        together = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
        return before + pc.binary_join(together, self.mark + before)[0].as_py() + self.mark

    def _ids(self, words: pa.Array, before: str) -> tuple[np.ndarray, np.ndarray]:
        """(ids of the words in turn, number of ids of each word), where ``before`` stands before each word."""
        text, odd = self._marked(words, before), {}
        if text.count(self.mark) > len(words) or any(o in text for o in self.odd):
            listed = [before + w for w in words.to_pylist()]
            odd = {i: np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.uint32) for i, w in enumerate(listed) if any(o in w for o in (self.mark, *self.odd))}
            text = self.mark.join(["" if i in odd else w for i, w in enumerate(listed)] + [""])
        if not self.spaced:
            # Lower case is taken letter by letter, whatever stands beside it; only sigma has a form for the end of words.
            text = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        parts, known = (self.plain if text.isascii() else self.parts).findall(text), self.known_parts
        if len(known) >= REMEMBERED:
            known.forget()
        numbers = np.fromiter(map(known.__getitem__, parts), np.int64, len(parts))
        known.tokenize()
        marks = np.flatnonzero(numbers == 0)
        ids, starts, ends = (np.frombuffer(a, np.uint32) for a in (known.ids, known.starts, known.ends))
        starts = starts[numbers].astype(np.int64)
        sizes = ends[numbers] - starts
        if odd:
            # Their ids take the places of their marks.
            places = marks[list(odd)]
            sizes[places] = [len(found) for found in odd.values()]
            starts[places] = len(ids) + np.cumsum(sizes[places]) - sizes[places]
            ids = np.concatenate([ids, *odd.values()])
        return _gathered(ids, starts, sizes), np.diff(np.cumsum(sizes)[marks], prepend=0)

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """The words of each text. For byte-level tokenizers all but the first had a space before them."""
        if not self.spaced:
            return pc.ascii_split_whitespace(texts)
        odd = pc.match_substring_regex(texts, _OTHER_SPACES)
        words = pc.split_pattern(texts, " ")
        if not pc.any(odd).as_py():
            return words
        # Spaces that open no word stay at the end of the word before them.
        others = pa.array([_OPENING.split(t) for t in texts.filter(odd).to_pylist()], pa.list_(pa.string()))
        flags = odd.to_numpy(zero_copy_only=False)
        place = np.where(flags, len(texts) + np.cumsum(flags) - 1, np.arange(len(texts)))
        return pa.concat_arrays([words, others]).take(pa.array(place))

    def _block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each text)."""
        words = self._words(texts)
        counts = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
        flat = words.flatten()
        coded = flat.dictionary_encode()
        distinct, which = coded.dictionary, coded.indices.to_numpy()
        plain = pc.string_is_ascii(distinct)
        flags = plain.to_numpy(zero_copy_only=False)
        place = np.where(flags, np.cumsum(flags), flags.sum() + np.cumsum(~flags)) - 1
        which, before = place[which], " " * self.spaced
        found = [self._ids(distinct.filter(plain), before), self._ids(distinct.filter(pc.invert(plain)), before)]
        if self.spaced:
            # First words stand without a space.
            which[counts[:-1]] = len(distinct) + np.arange(len(texts))
            found.append(self._ids(flat.take(pa.array(counts[:-1])), ""))
        ids, sizes = map(np.concatenate, zip(*found, strict=True))
        size = sizes[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        return _gathered(ids, (np.cumsum(sizes) - sizes)[which], size), np.diff(ends[counts])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn. Long texts are taken in blocks that end before a word."""
        if self.parts is None:
            for text in texts:
                yield np.array(self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids, "<u4")
            return
        pieces, owners, size = [], [], 0

        def laid_out() -> Iterator[tuple[int, np.ndarray]]:
            ids, lengths = self._block(pa.array(pieces, pa.string()))
            yield from zip(owners, np.split(ids, np.cumsum(lengths)[:-1]), strict=True)

        def blocks() -> Iterator[tuple[int, np.ndarray]]:
            nonlocal pieces, owners, size
            for i, text in enumerate(texts):
                raw, start = text.as_buffer().to_pybytes(), 0
                while start < len(raw) or start == 0:
                    end = len(raw)
                    if end - start > BLOCK:
                        space = _CUT.search(raw, start + BLOCK)
                        end = space.start() if space else end
                    pieces.append(raw[start:end])
                    owners.append(i)
                    size, start = size + end - start, max(end, 1)
                    if size >= BLOCK:
                        yield from laid_out()
                        pieces, owners, size = [], [], 0
            if pieces:
                yield from laid_out()

        current, parts = 0, []
        for owner, ids in blocks():
            if owner != current:
                yield np.concatenate(parts)
                current, parts = owner, []
            parts.append(ids)
        if parts:
            yield np.concatenate(parts)
