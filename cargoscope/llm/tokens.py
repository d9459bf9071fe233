"""Token ids of texts, with words that come again looked up and not encoded again."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# How tokenizers with word ends split lower-case Latin-1 text (their own pattern, with its character classes spelled out).
LETTER, NUMBER, SPACE = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", r" \t-\r\x85\xa0"
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{NUMBER}]|[^{SPACE}{LETTER}{NUMBER}]+")
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
MOST_WORDS = 400_000  # that are remembered; later ones are encoded each time


class TextTokenizer:
    """Encodes whole texts as arrays of ids, without special tokens around them.

    Where the tokenizer marks the ends of words and drops white space, the ids
    of a text are those of its words in a row. Latin-1 texts then go word by
    word, so each word is encoded once; all else goes through the tokenizer as
    it is. Both ways give the same ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_sentence = np.zeros_like(self.ends_word)
        for token, at in vocab.items():
            self.ends_word[at] = token.endswith("</w>")
            self.ends_sentence[at] = token.removesuffix("</w>").endswith((".", "!", "?"))
        self.by_word = SPLIT_RULE in json.dumps(spec.get("pre_tokenizer"), ensure_ascii=False).replace("\\\\", "\\")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        plain = [self.by_word and self._is_plain(t) for t in texts]
        pieces = [PIECES.findall(t.lower()) if ok else [] for t, ok in zip(texts, plain)]
        room = len(self.known) < MOST_WORDS
        fresh = [w for w in set().union(*pieces) if w not in self.known]
        self._learn(fresh)
        others = iter(self.tokenizer.encode_batch_fast([t for t, ok in zip(texts, plain) if not ok], add_special_tokens=False))
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.uint32) if ok else np.array(next(others).ids, np.uint32)
                 for own, ok in zip(pieces, plain)]
        if not room:
            for word in fresh:
                del self.known[word]
        return found

    def _is_plain(self, text: str) -> bool:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return False
        return not any(s in text for s in self.special)

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words, found in one go: each word ends with a token that ends a word."""
        if words:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            data = ids.tobytes()
            self.known |= {w: data[a:b] for w, a, b in zip(words, [0, *ends[:-1].tolist()], ends.tolist(), strict=True)}


@lru_cache(maxsize=2)
def text_tokenizer(definition: str) -> TextTokenizer:
    """One tokenizer per Python worker and definition (the text of its JSON file)."""
    return TextTokenizer(definition)
