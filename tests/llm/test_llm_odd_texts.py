"""Texts that are rare but would stop a whole job: very long runs, tags that never end."""

import os
import time

import pytest
from tokenizers import Tokenizer

from sessionflow.llm import extraction, packing
from sessionflow.llm.tokens import token_ids, tokenizer


@pytest.mark.parametrize("space", [" ", "\n", "　", " \n"])
def test_long_white_space_has_the_same_ids(space):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    with open(os.path.join(folder, packing.VOCABULARY), "rb") as f:
        own = tokenizer(f.read())
    run = space * (60_000 // len(space))
    for text in (run, f"a{run}b", f"a {run}", f"{run}é {run}'s 1"):
        assert token_ids(own, text) == plain.encode(text, add_special_tokens=False).ids
    assert sum(map(len, map(own.decode, [token_ids(own, space * 1_000_000 + "x")]))) == len(space) * 1_000_000 + 1


def test_tags_that_never_end_take_no_time():
    story = "<article><p>" + "This is the story of the day and it is what we have to say about it. " * 3 + "</p></article>"
    start = time.perf_counter()
    for odd in ("a <b ", "<button>", "<svg>", "<!", "<script", "<p><", "<a href='"):
        assert "story of the day" in extraction.main_text(story + odd * 60_000)
        assert "story of the day" in extraction.main_text(story + odd * 60_000 + "</button></svg>")
    assert time.perf_counter() - start < 20


def test_article_after_an_unclosed_button_stays():
    story = "This is the story of the day and it is what we have to say about it, as one of you said to me."
    for head in ("<button>Go", "<button>Go<p>x</p><button>Stop</button>", "<select><option>1", "<object>"):
        assert story in extraction.main_text(f"<article>{head}<p>{story}</p></article>")
    assert extraction.main_text(f"<article><button><b>Go</b></button><p>{story}</p><!-- x > y</article>") == story
    assert extraction.main_text(f"<article><p>{story}</p></article><script>let a = 1;") == story
