"""The e-commerce input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.storage.files import Location


@dataclass(frozen=True)
class Dataset:
    """A Parquet input table, defined by its name and ``name type`` column declarations."""

    name: str
    declaration: str

    @property
    def fields(self) -> dict[str, str]:
        return dict(field.split() for field in self.declaration.split(","))

    @property
    def columns(self) -> dict[str, str]:
        return self.fields

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``<data_dir>/<name>.parquet``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path).select(*self.columns)

    def stream(self, spark: SparkSession, path: str, **options: object) -> DataFrame:
        reader = spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(to_stream_path(spark, path)).select(*self.columns)


@dataclass(frozen=True)
class Log(Dataset):
    """An event log. Fields are declared in the order they appear in a text line, with the event time last.

    A stored log also has ``seq``, an arrival-order sequence number that breaks ties in event time.
    """

    redelivers: bool = False

    @property
    def columns(self) -> dict[str, str]:
        return {"seq": "bigint"} | self.fields

    @property
    def label(self) -> str:
        """The name that identifies this log in the raw lines table."""
        return self.name.removesuffix("_log")

    def time_ms(self) -> Column:
        """Return the event time in epoch milliseconds, or null on 64-bit overflow."""
        if "event_time_ms" in self.fields:
            return F.col("event_time_ms")
        return F.try_multiply("event_time", F.lit(1000))


BEHAVIOR = Log(
    "behavior_log",
    "user_id bigint, item_id bigint, category_id int, behavior string, event_time bigint",
)
MARKETING = Log(
    "marketing_log",
    "user_id string, behavior string, channel string, event_time_ms bigint",
    redelivers=True,
)
AD_CLICKS = Log(
    "ad_click_log",
    "user_id bigint, ad_id bigint, province string, city string, event_time bigint",
)
LOGINS = Log(
    "login_log", "user_id bigint, ip string, event_type string, event_time bigint"
)
ORDERS = Log(
    "order_log", "order_id bigint, event_type string, tx_id string, event_time bigint"
)
RECEIPTS = Log("receipt_log", "tx_id string, pay_channel string, event_time bigint")
LOGS = {
    log.label: log for log in (BEHAVIOR, MARKETING, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
}

RAW_LINES = Dataset(
    "raw_log_lines", "seq bigint, log_name string, file_name string, line_text string"
)
CLICKER_REVIEWS = Dataset(
    "clicker_reviews", "user_id bigint, verdict string, review_time bigint"
)
LOGIN_REVIEWS = Dataset(
    "login_reviews", "seq bigint, verdict string, review_time bigint"
)
CLICK_ARRIVALS = Dataset("ad_click_arrivals", "seq bigint, arrival_time_ms bigint")
DATASETS = {
    dataset.name: dataset
    for dataset in (
        *LOGS.values(),
        RAW_LINES,
        CLICKER_REVIEWS,
        LOGIN_REVIEWS,
        CLICK_ARRIVALS,
    )
}


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since streaming file sources accept only directories and globs."""
    if not Location(spark, path).is_file():
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"
