"""Spark helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.llm.arrays import SLICE_BYTES, slice_batches
from marketbook.operators.joins import build_key_lookup
from marketbook.sources.scratch import new_scratch_folder
from marketbook.sources.spread import spread


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from `data_dir`."""
    path = f"{data_dir}/{name}.parquet"
    return spread(spark.read.parquet(path), path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, but for text data: write compressed Parquet to the shared scratch folder and read it back."""
    path = new_scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, so that reading it starts no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id` with a non-null `text`, for operators that require unique ids.

    Null texts become empty strings, rows with a null id are dropped, and duplicate ids keep their maximum text.
    Only the texts of duplicate ids are shuffled.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    ).dropna(subset="doc_id")
    duplicate_ids = build_key_lookup(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return texts
    deduplicated = (
        texts.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return texts.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        stored(deduplicated, "repeated-ids")
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in slices of about `max_bytes` bytes.

    Null texts are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    @F.arrow_udf(return_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", most=max_bytes
        )
        return pa.concat_arrays(
            [func(batch["text"].fill_null("")) for batch in batches]
        )

    return process_texts(F.make_valid_utf8("text"))


def expand_struct(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Select `doc_id` and the fields of a struct, evaluating the struct once per row however its fields are used."""
    return docs.select("doc_id", F.inline(F.array(struct_col)))
