"""Encoding texts to token ids inside Spark tasks."""

from __future__ import annotations

import codecs
import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

# Words are joined in groups of this many for one call of the tokenizer.
_WORDS_PER_CALL = 200
# At about 200 bytes a word, the cache takes up to 200 MB.
_CACHED_WORDS = 1_000_000
# Longer words, and words of several parts from _SHORT_WORD on, recur too seldom to be kept.
_LONGEST_KEPT = 40
_SHORT_WORD = 10

# Latin and Cyrillic letters. Words of these, ASCII and common dashes and quotes are cut into parts here, by the split
# pattern of byte-level BPE; the tokenizer cuts all others itself.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏЀ-ҁҊ-ԯ"
_PLAIN_WORD = re.compile(rf" (?!\s)[\t\n\r!-~{_LETTERS}‐-‧]+(?<!\s)")
_PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+")

# Stands between words and between parts. Texts that have it are encoded whole.
_BETWEEN = "\0"


def _byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary, and a space for _BETWEEN."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    characters = [chr(byte if byte in visible else next(others)) for byte in range(0x100)]
    characters[ord(_BETWEEN)] = " "
    return "".join(characters)


_BYTE_CHARACTERS = _byte_characters()


class WordCachedEncoder:
    """Whole-text encoding with a byte-level BPE tokenizer that remembers words.

    A byte-level BPE with the usual split pattern never joins a non-space
    character with a space after it. A text may therefore be cut before every
    single space and encoded word by word with the same ids. Only words not
    seen before go through the tokenizer, and of those with punctuation or line
    ends only the parts not seen before. Texts in which white space stands
    before a space are encoded whole, because there the pattern looks at the
    whole run of white space.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._starts_with_space = np.zeros(self.vocabulary_size, dtype=bool)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._starts_with_space[token_id] = token.startswith("Ġ")
        # The same model for parts that are already cut and spelled in the vocabulary's characters.
        self._part_tokenizer = Tokenizer(self._tokenizer.model)
        self._part_tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
        split = self._tokenizer.pre_tokenizer
        self._cuts_parts = (
            isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(token.special for token in self._tokenizer.get_added_tokens_decoder().values())
        )
        # Ids of words with the space before them, and of parts of words.
        self._known: dict[str, bytes] = {}

    def _forget(self) -> None:
        """Make room: keep the shorter half of the words, which recur most."""
        middle = np.median(np.fromiter(map(len, self._known), dtype=np.int64))
        self._known = {word: ids for word, ids in self._known.items() if len(word) < middle}

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _cut_at_spaces(self, joined: bytes) -> list[bytes]:
        """Ids cut before each that starts with a space."""
        starts = np.flatnonzero(self._starts_with_space[np.frombuffer(joined, dtype="<u4")])
        cuts = [*(4 * starts).tolist(), len(joined)]
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn_parts(self, parts: list[str]) -> None:
        for i in range(0, len(parts), _WORDS_PER_CALL):
            group = parts[i : i + _WORDS_PER_CALL]
            # A part without a space follows one that stands alone, so that each starts at a space.
            spelled = _BETWEEN.join([part if part[0] == " " else " " + _BETWEEN + part for part in group]).encode()
            text, _ = codecs.charmap_decode(spelled, "strict", _BYTE_CHARACTERS)
            (encoded,) = self._part_tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = self._cut_at_spaces(np.array(encoded.ids, dtype="<u4").tobytes())
            self._known.update([(p, x if p[0] == " " else x[4:]) for p, x in zip(group, ids, strict=True)])

    def _encode_plain(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words, put together from those of their parts."""
        parts = _PARTS.findall("".join(words))
        new = list(set(parts).difference(self._known))
        self._learn_parts(new)
        joined = b"".join(map(self._known.__getitem__, parts))
        for part in new:
            if len(part) > _LONGEST_KEPT:
                del self._known[part]
        found = dict(zip(words, self._cut_at_spaces(joined), strict=True))
        self._known.update([(word, ids) for word, ids in found.items() if len(word) <= _SHORT_WORD])
        return found

    def _encode_new(self, words: set[str]) -> dict[str, bytes | None]:
        """Ids of words with the space before them; None where the text must be encoded whole."""
        plain = list(filter(_PLAIN_WORD.fullmatch, words)) if self._cuts_parts else []
        found: dict[str, bytes | None] = self._encode_plain(plain) if plain else {}
        if len(plain) == len(words):
            return found
        others = []
        for word in words.difference(plain):
            if word[-1].isspace():
                found[word] = None
            else:
                others.append(word)
        for i in range(0, len(others), _WORDS_PER_CALL):
            group = others[i : i + _WORDS_PER_CALL]
            ids = self._cut_at_spaces(self._ids(["".join(group)])[0])
            if len(ids) != len(group):
                ids = self._ids(group)
            found.update(zip(group, ids))
            self._known.update([(word, x) for word, x in zip(group, ids) if len(word) <= _LONGEST_KEPT])
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for NULL."""
        if len(self._known) > _CACHED_WORDS:
            self._forget()
        firsts, rows, missing = [], [], set()
        for text in texts:
            text = text or ""
            # The first word has no space before it. It is the whole text if that can't be cut.
            first, *words = [text] if _BETWEEN in text else text.replace(" ", _BETWEEN + " ").split(_BETWEEN)
            ids = list(map(self._known.get, words))
            gaps = [i for i, found in enumerate(ids) if found is None]
            unknown = [words[i] for i in gaps]
            missing.update(unknown)
            firsts.append(first)
            rows.append((ids, gaps, unknown))
        new = self._encode_new(missing)
        out = []
        for text, first, first_ids, (ids, gaps, unknown) in zip(texts, firsts, self._ids(firsts), rows):
            for i, word in zip(gaps, unknown):
                ids[i] = new[word]
            if ids and (first[-1:].isspace() or None in map(new.get, unknown)):
                out.append(self._ids([text])[0])
            else:
                out.append(first_ids + b"".join(ids))
        return out


@functools.lru_cache(maxsize=2)
def word_cached_encoder(tokenizer_file: str) -> WordCachedEncoder:
    """One encoder per Python worker, kept between its tasks."""
    return WordCachedEncoder(tokenizer_file)


def default_tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
