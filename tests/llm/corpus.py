"""Small corpora for the tests. All prose, insults and personal data in them are made up."""

from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.samples import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "12 34 !!",
    "\x00 nul\x00byte \x1c\x85\xa0\u2003 spaces that are not ASCII",
    "ÉCOLE Straße İstanbul ΟΔΟΣ 😀😀 日本語のテキスト e\u0301",
    "same same same same same same same same",
]
EDGE_CASE_ROWS = [
    *[
        (n, text, "ka" if n % 2 else "ol", None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    *[(-1, "a row that comes twice", "ka", "web", 22)] * 2,
    (-1, "another text under the same id", None, "web", 0),
    (None, "a text without an id", "ol", "web", 20),
    (None, None, None, None, None),
    (2**63 - 1, " ".join(f"long{n % 9973}" for n in range(30_000)), "ka", "web", None),
    (-(2**63), "oneword" * 400_000, "ka", "web", None),
]

# Syllables for three synthetic languages.
_SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mi sho ra ri".split(),
    "ol": "ol or em ben gra dun wes hof berg lich und ach".split(),
    "ez": "ez ci ño que la do ar ie ga bo ll ue".split(),
}
_VOCABULARIES = {
    lang: [
        "".join(word) for size in (1, 2, 3) for word in product(syllables, repeat=size)
    ]
    for lang, syllables in _SYLLABLES.items()
}
LANGUAGES = tuple(_SYLLABLES)


def words(rng: Random, n_words: int, lang: str = "ka") -> list[str]:
    """Sample words from a synthetic language, with a bias towards short words."""
    vocabulary = _VOCABULARIES[lang]
    return [
        vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(n_words)
    ]


def random_text(rng: Random, n_words: int, lang: str = "ka") -> str:
    return " ".join(words(rng, n_words, lang))


def make_documents(
    texts: Iterable[str | None], langs: Iterable[str | None] = ()
) -> DataFrame:
    """Build a documents DataFrame with three partitions and sequential IDs starting at 0."""
    langs = dict(enumerate(langs))
    rows = [
        (n, text, langs.get(n), "web", len(text or "")) for n, text in enumerate(texts)
    ]
    return make_df(rows, DOCUMENT_SCHEMA).repartition(3, "doc_id")


def collect_by_id(
    df: DataFrame, column: str | None = None, key: str = "doc_id"
) -> list:
    """Collect rows as dicts sorted by `key`, or only the values of `column` if given."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row[key])
    return [row[column] for row in rows] if column else rows


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns to test for name collisions, leaving existing columns unchanged.

    Covers `names`, names that operators use internally, and a name that needs escaping.
    """
    default_names = "key label draw place rows first domain _result_0 _ROW_0 _rank_0 _origin_0 a.b`c"
    new_cols = [
        name for name in [*names, *default_names.split()] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(new_cols, lit("own")))
