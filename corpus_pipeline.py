"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Stages process the full text
without truncation and return empty output for empty input. All but the last preserve the input columns, regardless
of column names or null values.

``run`` returns the packing layout. ``prepare_corpus``, called when this file runs as a script, writes the token ids.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import queries
from orderlens.llm.exact_dedup import drop_exact_duplicates
from orderlens.llm.language_id import identify_languages, train_language_model
from orderlens.llm.packing import build_sequences, pack_pieces
from orderlens.llm.simhash import drop_near_duplicates
from orderlens.llm.stages import write_stages
from orderlens.llm.substring_dedup import remove_repeated_passages
from orderlens.sources.workspace import new_scratch_path


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in a ``row`` struct so output columns cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, no matching trained language, or no language likelier than the rest combined.

    Null and empty texts are therefore dropped. Rows without a ``lang`` or an id are excluded from training. Every row
    is classified by its text alone, so duplicate rows are kept or dropped together.
    """
    model = train_language_model(docs.filter(~queries.is_held_out()))
    return (
        identify_languages(_nest_original_row(docs), model)
        .filter("accepted")
        .select("row.*")
    )


def keep_one_of_each_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Null and empty texts are treated as equal. Duplicate rows collapse to one, and null ids sort last.
    """
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_of_each_near_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Null, empty and wordless texts form one cluster. Null ids sort last, ties on the smallest id are broken by text
    hash, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, update ``n_chars``, and drop documents with every word removed.

    Documents with nothing to remove, including null and empty texts, are returned unchanged. Null ids sort last.
    Rows with the same id, including duplicate rows, are not deduplicated against each other.
    """
    deduped_df = remove_repeated_passages(
        _nest_original_row(docs), queries.MIN_REPEATED_WORDS
    )
    is_unchanged = F.col("n_removed") == 0
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    remaining_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a training sequence.

    A null or empty text yields one piece containing the end token. Every row produces its own pieces regardless of
    its id, and other columns are ignored.
    """
    return queries.build_packing_layout(docs)


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack like ``pack_into_sequences``, but return one row per sequence with its token ids and piece lengths."""
    return build_sequences(
        pack_pieces(queries.build_token_pieces(docs), queries.SEQUENCE_TOKENS)
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_of_each_text),
    ("simhash_near_dedup", keep_one_of_each_near_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``. Each result is written below ``spark.checkpoint.dir``."""
    *_, layout_path = write_stages(
        spark, STAGES, sf_dir, new_scratch_path(spark, "corpus")
    ).values()
    return spark.read.parquet(layout_path)


def prepare_corpus(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, str]:
    """Write each filter stage's output and then ``sequences``, resuming an interrupted run. Return the table paths."""
    return write_stages(
        spark, [*STAGES[:-1], ("sequences", fill_sequences)], data_dir, output_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus and print each stage's name, row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "destination",
        help="folder for the tables; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("orderlens-corpus").getOrCreate()
    for name, path in prepare_corpus(spark, args.data_dir, args.destination).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
