"""Build packed training sequences from raw documents: `spark-submit corpus_pipeline.py <data folder> <output folder>`.

Each stage takes the previous stage's output and the directory containing the `labels` and `benchmark` tables. Every
stage except packing preserves the input columns, regardless of their names, and returns empty output for empty input.
Null and empty texts pass through those stages unchanged and are packed as a single end token. Duplicate rows are kept
or dropped together and packed once. Rows with a null ID are filtered on their text, but are never treated as
duplicates and are not packed.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.llm.corpus import read_table, stored
from marketbook.llm.decontamination import drop_contaminated
from marketbook.llm.jaccard import drop_near_duplicates
from marketbook.llm.line_dedup import remove_repeated_chunks
from marketbook.llm.queries import build_packing_plan, fit_toxicity_from_labels
from marketbook.llm.toxicity import drop_toxic
from marketbook.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`."""
    return drop_toxic(docs, fit_toxicity_from_labels(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, drop documents left empty as a result, and update `n_chars`.

    Near-duplicates keep the lines they share with the original so the next stage can still detect and drop them.
    """
    removed_count_col = f"lost_{uuid.uuid4().hex}"
    cleaned_df = remove_repeated_chunks(
        docs, count_as=removed_count_col, spare_near_copies=True
    ).filter(f"{removed_count_col} = 0 OR text != ''")
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars",
            F.when(F.col(removed_count_col) > 0, text_length).otherwise(
                F.col("n_chars")
            ),
        )
    return cleaned_df.drop(removed_count_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a text corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="new folder for the place of each piece, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
