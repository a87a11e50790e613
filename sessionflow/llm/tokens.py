"""Token ids of a byte-level BPE vocabulary.

A vocabulary file lists each token's bytes in base64 and its id, which is also its
merge rank. Strings of special tokens in a text are ordinary text.
"""

from __future__ import annotations

import base64
import functools
import re
from itertools import chain

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def tokenizer(vocabulary: bytes) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary file's content; a worker builds it once."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


# White space as PATTERN knows it. Its engine gives up on runs of about a million characters.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of any text. PATTERN makes one piece of a run of white space but for its last character before more text."""
    out, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        out += [encoding.encode_ordinary(text[at : run.start()]), encoding._encode_single_piece(text[run.start() : end].encode())]
        at = end
    return list(chain(*out, encoding.encode_ordinary(text[at:])))
