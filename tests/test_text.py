import re
import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from newsmill.functions.text import is_usable, normalise
from tests.support import applied

NORMALIZATION_CASES = {
    None: "",
    "!!!": "",
    "  Foo--BAR_baz  ": "foo bar_baz",
    "don't_stop": "don t_stop",
    "Привет, МИР": "привет мир",
    "中文，新闻。": "中文 新闻",
    "STRASSE ẞ": "strasse ß",
    "ΟΔΟΣ ΟΔΟΣ!": "οδος οδος",
    "İstanbul — IŞIK": "i\u0307stanbul işik",
    "हिन्दी समाचार": "ह न द सम च र",
    "😀 ok": "ok",
    "\x1ca\x1fb\xa0c\u200bd\n": "a b c d",
}

# Unicode 3.2 characters are classified consistently by every version Python or Java may ship.
UNICODE_3_2_CHARACTERS = [
    character
    for character in map(chr, range(sys.maxunicode + 1))
    if unicodedata.ucd_3_2_0.category(character) not in ("Cn", "Cs", "Co")
]


def plain_normalise(text: str) -> str:
    return " ".join(re.findall(r"\w+", text)).lower()


def test_normalise_known_cases(spark):
    assert applied(spark, normalise, NORMALIZATION_CASES) == list(
        NORMALIZATION_CASES.values()
    )


def test_text_is_usable_iff_normalised_text_is_non_empty(spark):
    assert applied(spark, is_usable, NORMALIZATION_CASES) == [
        bool(text) for text in NORMALIZATION_CASES.values()
    ]


def test_keep_marks_preserves_combining_marks(spark):
    texts = ["हिन्दी समाचार!", "ไทย ข่าว", "Cafe\u0301"]
    actual = applied(spark, lambda text: normalise(text, keep_marks=True), texts)
    assert actual == ["हिन्दी समाचार", "ไทย ข่าว", "cafe\u0301"]


def test_normalise_matches_python_for_all_unicode_3_2_characters(spark):
    texts = [
        " ".join(
            f"a{character}b"
            for character in UNICODE_3_2_CHARACTERS[start : start + 500]
        )
        for start in range(0, len(UNICODE_3_2_CHARACTERS), 500)
    ]
    assert applied(spark, normalise, texts) == list(map(plain_normalise, texts))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text("ΣσΑaİI1_ʰ\u0301 .\n😀", max_size=8), min_size=50, max_size=100)
)
def test_context_sensitive_lowercasing_matches_python(spark, texts):
    assert applied(spark, normalise, texts) == list(map(plain_normalise, texts))
