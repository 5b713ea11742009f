"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the input directory. Every stage except the last preserves the columns of ``docs``,
including extra columns with arbitrary names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from shoalbook.llm import jaccard_join, line_templates, mixing, packing, quality
from shoalbook.llm.encoding import resolve_tokenizer_path
from shoalbook.llm.frames import unpack_row, pack_row
from shoalbook.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER, read_table
from shoalbook.sources.store import Store


def keep_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    Duplicate documents get the same result.
    """
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality.verdict("text", model)["kept"])


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines from all but the first document with them and update ``n_chars``.

    Documents reduced to whitespace are dropped; those that were already blank are kept.
    Near-duplicates retain the long lines they share with the original, because the next stage
    could not detect them otherwise.
    """
    packed_df = docs.select(pack_row(), "doc_id", "text")
    near_dup_config = line_templates.NearDuplicateConfig()
    cleaned_df = line_templates.drop_template_lines(
        packed_df, keep_first=True, spare=near_dup_config
    )
    is_unchanged = col("n_dropped_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return unpack_row(filtered_df, text=col("text"), n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles.

    Keeps one row, with the smallest id, per connected component. Rows with no words or a null id
    belong to no component and are always kept.
    """
    return jaccard_join.deduplicate_by_component(
        docs, jaccard_join.find_similar_components(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows so each source is weighted by the square root of its size.

    A null source counts as its own source. Upsampled copies keep the original ``doc_id``.
    """
    packed_df = docs.select(pack_row(), "doc_id", "source", "text")
    return unpack_row(mixing.mix(packed_df, mixing.compute_source_rates(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return segments with token ids and a checksum."""
    segments = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return segments.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", keep_quality_documents),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to a Parquet table.

    Rerunning with the same ``output_dir`` and ``run_id`` skips completed stages.
    """
    store = Store(spark, sf_dir, output_dir, run_id)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.finished(name, "replace") or store.replace(
            name, stage(spark, docs, sf_dir)
        )
    return docs
