"""Builders for small test corpora. All texts are synthetic, including the low-quality ones."""

import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}
SYLLABLES = {
    "aa": "th er in on an re ed nd ha at en es".split(),
    "bb": "sch ung keit ge ver pf tz ü ä ein lich ber".split(),
    "cc": "ка ро ми на сто вы ли по же ты ду бе".split(),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "row key size bin node path digest fingerprint block bucket draw salt serial words limits score a.b".split()


def prose(seed: int, words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        word.upper() + rng.choice("#$%&") * 3 for word in prose(seed, words).split()
    )


def replace_words(text: str, *indices: int) -> str:
    """Replace the words at the given indices with placeholder words."""
    return " ".join(
        f"edit{i}" if i in indices else word for i, word in enumerate(text.split())
    )


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def in_fold(doc_id: int | None, fold: int, of: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % of == fold


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "12 34 ...",
    "One",
    "oNE",
    "Émile ǅ İ K",
    "émile ǅ İ K",
    "no\u00a0break\u2003here \u0085 😀😀  two  spaces \n\n it's <|endoftext|> \x00 end ",
    "a b c a b c d\nsame line\n \nsame line\n \nsame line\r\n<b>#1</b>",
    "x" * 20_000,
    prose(1, 30_000),
]


def table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table with the schema of an input table. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def make_df(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(table_name, list(rows)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of the ``CONFLICTING_COLUMNS`` that ``df`` lacks, set to the literal "mine"."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def write_corpus(data_dir: str, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            table(table_name, tables.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return data_dir


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def odd_corpus(data_dir: str) -> str:
    """Write a corpus of normal, low-quality, duplicate and edge-case texts, with nulls in every non-id column."""
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(100, 160)),
        prose(100).upper(),
        replace_words(prose(101), 0),
        *map(junk, range(20)),
    ]
    langs = ["aa", "aa", "aa", None]
    sources = ["b", None, "B", "b", "é"]
    urls = [
        None,
        "",
        "no scheme.net/",
        "https://EXAMPLE.net",
        "x://a.Example.NET/en/?q=://b.org/fr/",
    ]
    urls += ["http://net/#/en/"]
    urls += [
        "http://myexample.net/en/",
        "http://example.net/EN/",
        "http://example.com:80/de/",
        "://É.org/fr/\n",
    ]
    return write_corpus(
        data_dir,
        documents=[
            (doc_id, text, langs[doc_id % 4], sources[doc_id % 5])
            for doc_id, text in enumerate(texts)
        ],
        labels=[
            (0, None),
            *(
                (doc_id, int(doc_id < len(texts) - 20))
                for doc_id in range(len(EDGE_CASE_TEXTS), len(texts) + 5)
            ),
        ],
        pages=list(enumerate(urls)),
    )
