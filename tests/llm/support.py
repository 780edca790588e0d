"""Small test corpora and shared helpers. All text is synthetic."""

import re
from random import Random

from tests.support import executed_plan

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two\tthree\n",
    "no break space\x1c\x85here",
    "İstanbul ǅ straße 日本語のテキスト 🙂🙂 é \x00",
    "1234 5678 !!! ###",
    "x" * 70_000,
    "again and " * 30_000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = """_0 _hot _key0 _lane _level _measures _rate _rows _salt _size _stratum _text _value0
    _words anchor bucket copy count cuts digest key level load m shard size weight""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, num_words, vocab_size=5000):
    """Generate ``num_words`` synthetic words from the given random seed."""
    rng = Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def with_ids(texts, start=0):
    return list(enumerate(texts, start))


def with_clashing_columns(df, *extra_columns):
    """Add columns for testing name collisions, each filled with its own name."""
    literal_exprs = [
        f"'{name}' AS `{name}`"
        for name in (*CLASHING_COLUMNS, "odd.name", *extra_columns)
    ]
    return df.selectExpr("*", *literal_exprs)


def assert_clashing_columns_intact(rows):
    assert rows and all(
        row[name] == name for row in rows for name in (*CLASHING_COLUMNS, "odd.name")
    )


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", executed_plan(df))
