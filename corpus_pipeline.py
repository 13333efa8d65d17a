"""Clean, deduplicate and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus data directory, and
processes the full output of the previous stage. All but the last return the retained documents with
every input column preserved, regardless of its name. Null text is treated as empty, long text is
never truncated, and empty input produces empty output. Only exact deduplication collapses duplicate
rows; every other stage treats each copy the same way.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or with ``spark-submit``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from itemflow.frames import materialize
from itemflow.llm.corpus import read_table
from itemflow.llm.decontamination import drop_contaminated
from itemflow.llm.exact_duplicates import drop_exact_duplicates
from itemflow.llm.near_duplicates import drop_near_duplicates
from itemflow.llm.packing import build_packing_layout
from itemflow.llm.toxicity import drop_toxic, fit_on_training_labels
from itemflow.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of at least 0.7. Keep all rows if there are no labelled examples."""
    return drop_toxic(docs, fit_on_training_labels(spark, docs, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null ids sort lowest, and only one row is kept on a tie.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80 percent five-word shingle similarity and keep the smallest id per cluster.

    Rows with no words or a null id are never matched and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5 percent of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, splitting only longer ones. Return one row per chunk."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
