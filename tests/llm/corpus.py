"""Small test corpora. All texts are synthetic, mixing random syllables with real function words."""

import random
import re

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_LANGUAGES = {
    "en": (
        "the of and to a in is that it for".split(),
        "th er on an re ing tion ly sh wh ea ble".split(),
    ),
    "de": (
        "der die und in den von zu das mit sich".split(),
        "sch en ung ge ä ö ü heit lich tz pf ß".split(),
    ),
    "ru": (
        "и в не на я что с он а как".split(),
        "ст но то ен ов ни ра во ко пр ый щи".split(),
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÉCOLE İstanbul ǅ ẞ K\u00a0glued\u2003together\x1cstill\u0085one \x00 🙂🙂 e\u0301 漢字かな",
    "12345 67890 !!! ### <b>&amp;</b> $5 | 100%",
    "line\nline\n\n \n \nline\r\nline\r\n",
    "same " * 120,
]

# Column names that operators use internally for intermediate results.
CONFLICTING_COLUMN_NAMES = "row kept verdict size words tokens start fingerprint text_hash count copies band draw shard".split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    stopwords, syllables = _LANGUAGES[lang]

    def generate_word() -> str:
        return (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )

    sentences = [
        [generate_word() for _ in range(min(12, num_words - start))]
        for start in range(0, num_words, 12)
    ]
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, lang="en", source="web"):
    """Build a documents DataFrame from ``(id, text)`` pairs, or from plain texts using their index as the ID."""
    pairs = (
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    )
    return frame(spark, DOCUMENT_SCHEMA, [(*pair, lang, source) for pair in pairs])


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"map('{name}', 1) AS `{name}`"
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
        ),
    )
