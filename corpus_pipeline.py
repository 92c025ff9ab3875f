"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage takes the Spark session, the
previous stage's output and the data directory. Every stage except the last preserves its input columns,
regardless of their names. All stages return an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventlens import build_session
from eventlens.llm import decontamination, mixing, quality, simhash
from eventlens.llm.queries import SOURCE_MIX, read, store_and_verify
from eventlens.storage.files import Location
from eventlens.storage.scratch import create_scratch_folder, scratch_scope


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or matches none of the corpus language profiles."""
    return quality.drop_low_quality(docs, quality.fit_language_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Upsampled rows keep their id."""
    return mixing.mix_documents(docs, SOURCE_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token ids to ``output`` or a scratch folder, and return a manifest of the stored rows."""
    return store_and_verify(docs, output or create_scratch_folder(spark, "tokens"))


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run each stage on the previous stage's Parquet output, and return the final stage's manifest.

    Stages write to ``<stage>/rows`` under ``output`` or a scratch folder; tokens go to ``token_output/store``.
    A stage's folder is committed only on success, so rerunning with the same ``output`` skips completed stages.
    """
    output_dir = Location(spark, output or create_scratch_folder(spark, "corpus"))
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            with scratch_scope(), (output_dir / name).staged() as staging:
                stage_fn = (
                    partial(stage, output=f"{staging.path}/store")
                    if stage is write_tokens
                    else stage
                )
                stage_fn(spark, docs, sf_dir).write.parquet(f"{staging.path}/rows")
        docs = spark.read.parquet(f"{output_dir.path}/{name}/rows")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a store of training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the results of this corpus; an interrupted run resumes in it",
    )
    arguments = parser.parse_args()
    stored = run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output)
    stored.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
