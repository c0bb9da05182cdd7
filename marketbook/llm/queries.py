"""Queries that run each corpus operator on its full input table in a data directory and summarize the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.functions.sql import to_aliased_columns
from marketbook.llm.corpus import read_table, stored
from marketbook.llm.decontamination import flag_contaminated
from marketbook.llm.jaccard import JaccardJoin
from marketbook.llm.licenses import default_license_model, scan_licenses
from marketbook.llm.line_dedup import remove_repeated_chunks
from marketbook.llm.mixing import SourceMix, assign_cyclic_weights
from marketbook.llm.packing import CAPACITY, pack_pieces
from marketbook.llm.pii import default_pii_model, find_pii
from marketbook.llm.pii_candidates import CERTAIN_KINDS, KINDS
from marketbook.llm.quality import clean_lines
from marketbook.llm.search import ranked_search
from marketbook.llm.secrets import STRONG_KINDS, find_secrets
from marketbook.llm.suffix_dedup import remove_repeated_passages
from marketbook.llm.tokens import tokenize_into_chunks
from marketbook.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from marketbook.llm.whitening import fit_whitening, identity_error, whiten

HELD_OUT_FILTER = "crc32(CAST(doc_id AS string)) % 3 = 1"


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document chunk to a packed sequence, replacing its token ids with a checksum."""
    chunks = tokenize_into_chunks(docs, CAPACITY).selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(chunks, CAPACITY)


def fit_toxicity_from_labels(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the `labels` table, holding out a third of the labels for evaluation."""
    return fit_toxicity(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            f"NOT {HELD_OUT_FILTER}"
        ),
    )


def _span_digest(kinds: Sequence[str], spans: str, base_predicate: str) -> list[Column]:
    """Build summary columns: base span counts per kind, a hash of the base spans, and all spans serialized as text."""
    base_spans = f"filter({spans}, span -> {base_predicate})"
    serialize_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}' AND {base_predicate})))"
        for kind in kinds
    }
    return to_aliased_columns(
        **count_exprs,
        base_sha256=f"sha2({serialize_template.format(base_spans)}, 256)",
        spans=serialize_template.format(spans),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token training sequences and return each chunk's position."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate cluster."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from the `benchmark` table and report the matching items."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families referenced in each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), default_license_model(spark)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-cleaning metrics for each document and whether it passes the quality filter."""
    cleaned = clean_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "*", *to_aliased_columns(clean_sha256="sha2(clean_text, 256)")
    ).drop("clean_text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus and count the lines removed from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs, count_as="n_removed_lines")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate full or partial credentials in each document."""
    findings = find_secrets(read_table(spark, data_dir, "documents"))
    return findings.select(
        "doc_id", *_span_digest(STRONG_KINDS, "spans", f"span.kind IN {STRONG_KINDS}")
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate personally identifiable information (PII) in each document."""
    findings = find_pii(
        read_table(spark, data_dir, "documents"), default_pii_model(spark)
    )
    ranked_span = f"struct(array_position(array{KINDS}, span.kind) AS rank, span.start, span.end, span.kind, span.certain)"
    sorted_spans = f"sort_array(transform(spans, span -> {ranked_span}))"
    return findings.select(
        "doc_id", *_span_digest(CERTAIN_KINDS, sorted_spans, "span.certain")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity_from_labels(docs, data_dir))
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT_FILTER} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}D) AS predicted",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 or more bytes seen in earlier documents; return removal counts and a hash of the rest."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each `benchmark` item."""
    return ranked_search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        k=10,
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the corpus size, capped at two epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    mix = SourceMix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), share=1.5, max_epochs=2
    )
    return mix.plan().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the `embeddings` to integers and return eight whitened components per vector, with fit diagnostics."""
    quantized = "transform(embedding, entry -> if(abs(entry) < double('inf'), floor(1024 * double(entry)), NULL))"
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id",
        *to_aliased_columns(
            embedding=f"transform({quantized}, entry -> try_add(entry, 100000))"
        ),
    )
    model = fit_whitening(vectors, components=8)

    # Squared distance from the mean, scaled by n squared. The result is exact, or null on 64-bit overflow.
    sums = F.lit([f"{total:.0f}" for total in model.sums]).try_cast("array<bigint>")
    scaled_diffs = F.zip_with(
        "embedding",
        sums,
        lambda value, total: F.try_subtract(
            F.try_multiply(value, F.lit(model.n)), total
        ),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.expr("0L"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    whitened = stored(
        whiten(vectors.withColumn("deviation", deviation), model), "whitened"
    )
    explained_variance_ratios = F.lit(
        [variance / model.total_variance for variance in model.variances]
    ).cast("array<double>")
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(embedding) AS (place, whitened)"
    ).select(
        "vec_id",
        *to_aliased_columns(component="place + 1", n=f"{model.n:d}L"),
        "deviation",
        "whitened",
        F.get(explained_variance_ratios, "place").alias("explained"),
        F.lit(identity_error(whitened, model)).alias("identity_error"),
    )
