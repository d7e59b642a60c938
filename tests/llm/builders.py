"""Builders for small test corpora. All texts here, including the malformed ones, are synthetic."""

import random

from feedgate.llm.tables import CORPUS_SCHEMAS
from feedgate.session import create_local_df
from tests.builders import write_parquet

SYLLABLES = {
    "lake": "ka lo mi nu sa ti ve ya".split(),
    "moor": "brz czk dwo gry psz trz wsk".split(),
    "дол": "бо да жи ку ле мя ро щё".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "x",
    "X",
    "two words",
    "two  words\n",
    "twowords",
    "12 34 !?",
    "\x00",
    "a\x1cb\x85c\xa0d e　f",
    "I'll say they're DONE'S 'tis",
    "İstanbul ǅ ß ẞ é é",
    "𠮷野家 😀😀 👩‍👩‍👧 数据质量",
    "before<|endoftext|>after <|endoftext|> <|endoftext",
    "   lead and trail   \n\n\n",
    "again " * 40,
    "a" * 70_000,
]

# Column names that the operators use internally, plus some that require quoting.
CLASHING_NAMES = (
    "id hash salt content standing shared best row size rows words copies repeat count line_no cell fingerprint "
    "node digest token group owner weight rank eligible weighed query_id block "
    "component prediction decision other_source given_0 Score KEPT host a.b `c`"
).split()


def generate_text(rng, num_words, language="lake"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Build a documents DataFrame from texts or partial row dicts. ``doc_id`` defaults to the zero-based position."""
    records = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return create_local_df(
        spark,
        ({"doc_id": n} | row for n, row in enumerate(records)),
        CORPUS_SCHEMAS["documents"],
    )


def make_documents_df(spark, pairs):
    """Build a documents DataFrame from (id, text) pairs."""
    return documents(
        spark, ({"doc_id": doc_id, "text": text} for doc_id, text in pairs)
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *("map('kept', 7)" for _ in CLASHING_NAMES)).toDF(
        *df.columns, *CLASHING_NAMES
    )


def write_corpus(folder, **tables):
    for name, schema in CORPUS_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)


def write_edge_case_corpus(folder):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), k=60)
    texts = [
        generate_text(rng, rng.randrange(5, 300), language) for language in languages
    ]
    long_text = generate_text(rng, 30_000)
    texts += [
        texts[0],
        texts[1] + " ka",
        texts[2].replace(" ", "\n "),
        long_text,
        f"lo {long_text[70_000:]}",
        *EDGE_CASE_TEXTS * 2,
    ]
    ids = rng.sample(range(-500, 500), len(texts) - 2) + [2**63 - 1, -(2**63)]
    sources = rng.choices(
        ["hot", "hot", "hot", "Zed", "", "é", "\U00010000", "￿", None], k=len(texts)
    )
    docs = [
        {"doc_id": doc_id, "text": text, "lang": language, "source": source}
        for doc_id, text, language, source in zip(
            ids, texts, languages + [None] * len(texts), sources
        )
    ]
    vectors = [
        [rng.choice([-0.5, -0.01, 0.0, 0.3]) for _ in range(3)] for _ in range(90)
    ]
    vectors[20:20] = [
        None,
        [None, 1.0, 1.0],
        [float("nan"), 1.0, 1.0],
        [float("-inf"), 1.0, 1.0],
    ]
    hosts = [
        "example.com",
        "WWW.Example.COM",
        "a.www.example.com",
        "xexample.com",
        "net",
        "b.net:80",
        "É.net",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/es/1?x=/fr/",
        "#/en/",
        "/fr/://a\n𠮷",
        "/x.example.com/en/",
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        *(f"http://{host}{path}" for host in hosts for path in paths),
    ]
    return write_corpus(
        folder,
        documents=docs,
        labels=(
            {"doc_id": doc_id, "quality": rng.choice([0, 1, 1, None])}
            for doc_id in [*ids[::2], 9999]
        ),
        embeddings=(
            {"vec_id": n - 20, "embedding": vector} for n, vector in enumerate(vectors)
        ),
        benchmark=(
            {"item_id": n, "text": text}
            for n, text in enumerate([*texts[:9], long_text[:900], *EDGE_CASE_TEXTS])
        ),
        pages=({"page_id": n, "url": url} for n, url in enumerate(urls)),
    )
