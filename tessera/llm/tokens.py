"""Token ids of whole texts by public tokenizers, as little-endian unsigned 32-bit integers.

Every text ends with ``END_ID``, also an empty one.  A special token written
out in a text gets its own id, as a plain call of the tokenizers library gives
it, unless the caller asks for ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from zlib import crc32

from tessera.llm.text import LOWER, per_worker

END_ID = 2
END = array("I", [END_ID]).tobytes()
Encoder = Callable[[list[bytes]], Iterator[bytes]]

#: UTF-8 of white space beyond ASCII's usual six.
OTHER_SPACE = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]"
                         rb"|\xe2\x81\x9f|\xe3\x80\x80")
#: The bytes that those begin with; most texts have none, which is quicker to see.
MAY_BE_SPACE = re.compile(rb"[\x1c-\x1f\xc2\xe1-\xe3]")
#: A stop or comma that may belong to a longer run of punctuation.
STOP_IN_RUN = re.compile(rb"[^a-z0-9 \t\n\r\x0b\x0c][.,]")
STOP_AFTER_WORD = re.compile(rb"(?<=[a-z])(?=[.,])")
#: How byte-level BPE splits a text before merging.  The last but one
#: alternative only matters where white space characters follow each other.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPLIT_SPACES = SPLIT + r"|\s+(?!\S)|\s+"
SPACES = re.compile(r"\s\s")
#: The special token of byte-level vocabularies; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_encoder(ranks_file: str, special: bool = True) -> Encoder:
    """Byte-level BPE from a file of base64 tokens and ranks.

    Without ``special``, a written-out special token is ordinary text.
    """
    def load():
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return [tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks,
                                  special_tokens={END_OF_TEXT: len(ranks)})
                for name, pattern in (("spaces", SPLIT_SPACES), ("words", SPLIT + r"|\s+"))]

    with_spaces, words = per_worker("byte-level", crc32(ranks_file.encode()), load)

    def encode(texts: list[bytes]) -> Iterator[bytes]:
        for text in map(bytes.decode, texts):
            encoding = with_spaces if SPACES.search(text) else words
            if special and END_OF_TEXT in text:
                ids = encoding.encode(text, allowed_special="all")
            else:
                ids = encoding.encode_ordinary(text)
            yield array("I", ids).tobytes() + END

    return encode


class WordIds(dict):
    """Ids of words, found on first use and kept.

    Beyond ``limit`` words it starts afresh, which costs time but changes no id.
    """

    def __init__(self, ids_of: Callable[[bytes], bytes], limit: int = 1_000_000):
        super().__init__()
        self.ids_of, self.limit = ids_of, limit

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self[word] = self.ids_of(word)
        return ids


def word_pieces(text: bytes) -> list[bytes]:
    """The lower-cased text in pieces that never merge: words apart from the stop or comma after them."""
    text = text.translate(LOWER)
    if STOP_IN_RUN.search(text):
        return STOP_AFTER_WORD.sub(b" ", text).split()
    return text.replace(b".", b" .").replace(b",", b" ,").split()


def word_encoder(tokenizer_file: str) -> Encoder:
    """A tokenizer that lower-cases, drops white space and merges within words only.

    Each distinct word is encoded once and its ids are remembered.  Texts with
    unusual white space or ``<|``, which special tokens begin with, are encoded whole.
    """
    def load():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        merge = tokenizer.model.tokenize

        def ids_of(piece: bytes) -> bytes:
            text = piece.decode()
            if text.isascii() and text.isalpha():  # needs no normalising or splitting
                return array("I", [token.id for token in merge(text)]).tobytes()
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

        return WordIds(ids_of)

    known = per_worker("word-level", crc32(tokenizer_file.encode()), load)

    def encode(texts: list[bytes]) -> Iterator[bytes]:
        for text in texts:
            if b"<|" in text or MAY_BE_SPACE.search(text) and OTHER_SPACE.search(text):
                yield known.ids_of(text) + END
            else:
                yield b"".join(map(known.__getitem__, word_pieces(text))) + END

    return encode
