"""Build packed training sequences from raw documents: filter toxic texts, drop near duplicates, redact PII, then pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory. All but the last preserve the
columns of ``docs``, whatever their names. Every stage processes very long texts without truncation and returns an
empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from donorkeep.llm import jaccard_join, packing, pii, queries
from donorkeep.session import start_session
from donorkeep.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels table and drop the documents it flags. With no toxic labels, keep all rows.

    Null and empty texts are scored as having no informative words. Duplicate rows are kept or dropped together.
    """
    return queries.train_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    ).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Null and blank texts are never grouped.

    Rows with the same id and text are deduplicated.
    """
    return jaccard_join.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and update ``n_chars`` for the texts that change. No rows are dropped.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    redacted = pii.redact(docs.select("text", struct("*").alias("original")))
    n_chars = expr("if(text <=> original.text, original.n_chars, length(text))")
    updated = (
        col("original").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted.select(updated.alias("updated")).select("updated.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence. Null texts count as empty.

    Duplicate rows are each packed, and extra columns are ignored.
    """
    return packing.pack(queries.build_token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "input_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble(run(start_session(), args.input_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
