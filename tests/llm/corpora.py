"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

type Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "ÉCOLE İstanbul ΟΔΟΣ straße é ạ̇ 각",
    "no\xa0break \xa0 wide　 gap\x85 unit\x1f sep  \n\n  end  ",
    "箱📦 文字列には空白がない。 \x00 nul\x00",
    "it's <|endoftext|>we'll<|startoftext|> <|endoftext a.b,c x.'s 12,345.6 wait..., !",
    "a" * 700,
]

# Every output or intermediate column name used by the operators, plus two names that require quoting.
CLASHING_NAMES = (
    "accepted block content cutoff decoded first fingerprint id_order identity ids kept kept_bytes kept_text key "
    "lang_pred length lines n_removed N_TOKENS n_words offset piece range rank row score shard size slot start "
    "stratum text_hash tie_break words a.b c`d"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocabulary: int = 2000) -> str:
    return "".join(
        f"w{rng.randrange(vocabulary)}é" + rng.choice("      \n\t")
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_corpus(seed: int = 1) -> list[Document]:
    """Build a corpus of edge cases.

    Covers exact and near duplicates, shared passages, periodic and very long texts, null and duplicate ids,
    and duplicate rows.
    """
    rng = random.Random(seed)
    originals = [random_text(rng, rng.randrange(5, 300)) for _ in range(40)]
    passage = random_text(rng, 60)
    long_text = random_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *[originals[0]] * 30,
        *(
            apply_random_edits(rng, rng.choice(originals[:6]), rng.randrange(1, 4))
            for _ in range(40)
        ),
        *(
            random_text(rng, rng.randrange(20))
            + passage
            + random_text(rng, rng.randrange(20))
            for _ in range(25)
        ),
        *(random_text(rng, 150, vocabulary=2) for _ in range(8)),
        passage + random_text(rng, 9) + passage,
        "tick tock " * 200,
        "tock tick\n" * 20,
        long_text,
        random_text(rng, 30) + long_text[100_000:140_000],
    ]
    rng.shuffle(texts)
    documents = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    shared_id_text = random_text(rng, 80)
    null_id_docs = [(None, originals[1]), (None, random_text(rng, 50)), (None, None)]
    return [
        *documents,
        *documents[:7],
        *null_id_docs,
        (7000, shared_id_text),
        (7000, shared_id_text + "x"),
    ]


def make_documents_df(
    spark: SparkSession, documents: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, document)) for document in documents], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
