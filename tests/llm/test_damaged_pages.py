"""Text of damaged pages, which takes no longer than that of others. All markup is made up."""

import time

import pytest

from tenderflow.llm.languages import visible_text


def test_only_prose_is_left():
    page = "<p class='a'>One<!-- <b>no --> two<SCRIPT src=x>if (a < b) no();</script > three<style>p {}</style> a < b <!-- open <i>four</i>"
    assert visible_text(page).split() == ["One", "two", "three", "a", "<", "b", "open", "four"]
    assert visible_text("") == ""


@pytest.mark.parametrize("part", ["<", "<script ", "<!--", "<style><script>", "</script", "<script></script ", "--><!-"])
def test_time_grows_with_the_page(part):
    start = time.monotonic()
    visible_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 5
