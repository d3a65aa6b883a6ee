"""Convert raw documents to token files: identify languages, deduplicate, decontaminate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the
last return rows from their input with the schema unchanged. See each operator for its edge case handling.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER
"""

import argparse
import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm import decontamination, language, mixing, near_duplicates, queries
from tillmark.runtime import build_session
from tillmark.sources.storage import scratch_table

logger = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The model is trained without a holdout set so that it learns even the rarest language.
    """
    return docs.filter(language.fit_language_model(docs).verdict()["accepted"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    index = decontamination.index_benchmark(queries.read(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, index)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count."""
    return mixing.mix_sources(docs).documents


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, then read them back to return each document's location, size and checksum."""
    return queries.encode_and_reread(docs, output)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing intermediate results through shared storage.

    Each intermediate Parquet table is deleted once the next is written, so at most two exist at a time. Only
    the token files are retained. They are written to ``output``, which defaults to a new shared directory.
    """
    docs = queries.read(spark, sf_dir)
    *intermediate_stages, (_, last_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in intermediate_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    scratch_table(stage(spark, docs, sf_dir), name)
                )
            logger.info("%s passes on %d documents", name, docs.count())
        return last_stage(spark, docs, sf_dir, output)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    result_df = run(build_session(), args.data, args.output)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
