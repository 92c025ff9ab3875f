"""Queries that run each corpus operator with production settings on the ``<name>.parquet`` tables in a directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    decontamination,
    language,
    mixing,
    quality,
    secret_scan,
    simhash,
    substrings,
    token_counts,
    token_store,
    url_filter,
)
from eventlens.storage.files import Location
from eventlens.storage.scratch import create_scratch_folder

END_ID = 2
TOKEN_LIMIT = 1024
SOURCE_MIX = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_copies=3)
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)

_SMALL_TABLE_BYTES = 64 * 2**20


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a table from ``data_dir``. Small tables with fewer files than cores are repartitioned to use every core."""
    path = f"{data_dir}/{table}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    needs_repartition = (
        Location(spark, path).size() <= _SMALL_TABLE_BYTES
        and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df


def get_sql_definition(name: str) -> str:
    """Return the reference DuckDB SQL for a query, or for its exactly defined columns, for documentation and tests."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def store_and_verify(documents: DataFrame, path: str) -> DataFrame:
    """Write a token store, read it back, and return each document's offset, token count and CRC-32."""
    token_store.write_token_store(documents, path, end_id=END_ID)
    stored_df = token_store.read_token_store(documents.sparkSession, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def seekable_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a temporary token store and return their offsets, token counts and checksums."""
    return store_and_verify(
        read(spark, data_dir), create_scratch_folder(spark, "tokens")
    )


def divergence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language profiles fitted on the same corpus."""
    documents = read(spark, data_dir)
    return quality.evaluate_quality(documents, quality.fit_language_profiles(documents))


def redirect_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter decision for each page's URL, based on the rules or on the URL's aliases."""
    return url_filter.evaluate_urls(
        read(spark, data_dir, "pages"), url_filter.create_rule_table(spark, URL_RULES)
    )


def string_kernel_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` quarter of the corpus."""
    documents = read(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        documents, language.train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def whole_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length."""
    counts = token_counts.count_tokens(read(spark, data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def markov_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document's secrets, with counts and a digest of those that match a known pattern."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    documents = read(spark, data_dir)
    known_kinds = ("assign", "access", "hex")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(documents)
    )
    return secret_scan.scan_secrets(documents, model).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def template_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item."""
    return decontamination.find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        read(spark, data_dir), shingle_words=3, max_distance=3
    )
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def pareto_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the source mix."""
    allocations = mixing.allocate_copies(read(spark, data_dir), SOURCE_MIX)
    allocated_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        allocated_words,
        "source",
        "copies",
        "inclusion",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages against earlier documents, returning removed word counts and a digest of the remaining text."""
    deduplicated_df = substrings.remove_repeated_passages(
        read(spark, data_dir), window=50
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
