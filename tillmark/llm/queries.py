"""Queries that run the corpus operators on a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillmark.llm import (
    boilerplate,
    decontamination,
    examples,
    language,
    mixing,
    near_duplicates,
    outliers,
    personal_data,
    quality,
    secret_scan,
)
from tillmark.llm.token_files import TokenFileReader, write_token_files
from tillmark.llm.training import held_out
from tillmark.queries.inputs import table_path
from tillmark.runtime import materialize, new_scratch_path

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier check."""
    documents = read(spark, data_dir).select("doc_id", "lang", "source", "text")
    statistics = materialize(outliers.text_statistics(documents).drop("text"))
    return outliers.flag_outliers(
        statistics, outliers.fit_outlier_baselines(statistics)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
        "peers",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching items."""
    index = decontamination.index_benchmark(read(spark, data_dir, "benchmark"))
    return decontamination.flag_contamination(
        read(spark, data_dir).select("doc_id", "text"), index
    ).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a source mixture the size of the corpus, returning one row each time a document is sampled."""
    return mixing.mix_sources(
        read(spark, data_dir).select("doc_id", "source", "text")
    ).schedule.drop("text")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    return boilerplate.remove_boilerplate(
        read(spark, data_dir).select("doc_id", "source", "text")
    )


def encode_and_reread(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files, then read them back to get each document's offset, token count and checksum.

    ``output`` defaults to a new shared scratch directory, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    path = output or new_scratch_path(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(docs, path, tokenizer_file, END_OF_DOCUMENT)
    tokenized_docs = TokenFileReader(docs.sparkSession, path).documents()
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files, then read back and summarize each document."""
    return encode_and_reread(read(spark, data_dir))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep."""
    return near_duplicates.cluster_near_duplicates(
        read(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    documents = read(spark, data_dir)
    model = language.fit_language_model(documents.filter(~held_out()))
    texts = documents.select("doc_id", held_out().alias("held_out"), "text")
    return language.identify_languages(texts, model).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out the labels of a third of the documents from training."""
    features = materialize(
        read(spark, data_dir).select(
            "doc_id", quality.extract_text_features().alias("profile")
        )
    )
    model = quality.fit_quality_model(
        features, read(spark, data_dir, "labels").filter(~held_out())
    )
    scored = features.select(
        "doc_id",
        held_out().alias("held_out"),
        quality.quality_score(model).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _filter_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _count_by_kind(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    return [
        size(_filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]


def _format_spans(spans: Column) -> Column:
    """Format ``spans`` as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def _summarize_spans(
    spans: Column, base: Column, base_kinds: tuple[str, ...]
) -> list[Column]:
    """Return per-kind counts and a checksum of the ``base`` spans, followed by the formatted list of all ``spans``."""
    return [
        *_count_by_kind(base, base_kinds),
        sha2(_format_spans(base), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using the base rules and a neural network trained on synthetic examples."""
    documents = read(spark, data_dir).select("doc_id", "text")
    model = secret_scan.fit_secret_model(
        examples.generate_synthetic_examples(documents, examples.SECRET_TEMPLATES)
    )
    base_spans = F.filter("secrets", lambda span: span["kind"] != "learned")
    summary_columns = _summarize_spans(
        col("secrets"), base_spans, ("assign", "access", "hex")
    )
    return secret_scan.scan_secrets(documents, model).select("doc_id", *summary_columns)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using the base rules and boosted trees trained on synthetic examples.

    ``redacted`` is the text with the detected spans replaced by tags.
    """
    documents = read(spark, data_dir).select("doc_id", "text")
    model = personal_data.fit_personal_data_model(
        examples.generate_synthetic_examples(documents, examples.PII_TEMPLATES)
    )
    spans_by_kind = concat(
        *[
            _filter_by_kind(col("personal_data"), kind)
            for kind in personal_data.PII_TYPES
        ]
    )
    base_spans = F.filter("found", lambda span: span["base"])
    summary_columns = _summarize_spans(
        col("found"), base_spans, ("email", "ip", "card", "phone")
    )
    scanned = personal_data.redact_personal_data(documents, model).withColumn(
        "found", spans_by_kind
    )
    return scanned.select("doc_id", *summary_columns, "redacted")
