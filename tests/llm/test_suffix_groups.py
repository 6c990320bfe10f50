"""The suffix order equals that of plain sorting."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketyard.llm.suffix_groups import suffix_array


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text("ab", max_size=40), st.text("abc", max_size=60), st.text(max_size=30)).map(str.encode))
def test_suffixes_are_sorted(text):
    assert suffix_array(np.frombuffer(text, np.uint8)) == sorted(range(len(text)), key=lambda i: text[i:])
