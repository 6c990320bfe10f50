"""The folder of public vocabulary files, from TOKENIZER_DIR."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


# Made-up texts with odd white space, special tokens, combining marks and no words at all.
ODD_TEXTS = [None, "", " ", "\n\n a", "a  b\t\tc \n\nd  ", "don't you'LL it's!!'s", "x<|endoftext|> y <|startoftext|>",
             "\x1c a\x1fb\x85c\xa0d　e​ f", "Ünḯ ΑΣ ΣΑΣ. ß ǅ İ", "日本語のテキスト 123４５ ٣٤", "qzxjqzxj" * 50,
             "👩‍👩‍👧 ퟿� end", "́ ́a", "word " * 3000, "x" * 5000, "<|endoftext|>" * 3]
