"""Readers and writers for CSV files with headers, and a loader that caches them as Parquet."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkfit.functions.expressions import quoted
from sparkfit.operators.validation import check_rules, narrow_integers, profile_columns
from sparkfit.runtime.folders import Folder, OwnedFolder
from sparkfit.runtime.frames import cached, collect_bounded

logger = logging.getLogger(__name__)

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files with headers."""
    df.write.options(**CSV_DIALECT).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with headers using the given schema, or infer the types, including dates.

    Empty fields are null. With a schema, a quoted empty field round-trips as an empty string.
    Disable ``multiline`` if no value contains a line break, so that Spark can split large files.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=multiline, mode="FAILFAST")
    if schema is None:
        return reader.csv(path, inferSchema=True)
    # Spark reads an unquoted empty field as nullValue, which must differ from the empty string.
    return reader.schema(schema).csv(path, nullValue="\0null")


def read_csv_verbatim(spark: SparkSession, path: str) -> DataFrame:
    """Infer types like ``read_csv``, but keep a column as a string if casting would be lossy.

    For example, the code 007 looks numeric and would otherwise be read as 7.
    """
    inferred_types = dict(read_csv(spark, path).dtypes)
    raw_schema = ", ".join(f"{quoted(name)} string" for name in inferred_types)
    raw_df = spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST").csv(
        path, raw_schema
    )
    casts = {
        name: f"try_cast({quoted(name)} AS {dtype})"
        for name, dtype in inferred_types.items()
    }
    checks = (
        f"every(string({expr}) <=> {quoted(name)})" for name, expr in casts.items()
    )
    lossless = dict(zip(casts, raw_df.selectExpr(*checks).first()))
    return raw_df.selectExpr(
        *(
            f"{casts[name]} AS {quoted(name)}" if lossless[name] else quoted(name)
            for name in casts
        )
    )


def round_trip_csv(df: DataFrame, folder: Folder) -> DataFrame:
    """Write a DataFrame as CSV and read it back with the same schema."""
    write_csv(df, folder.path)
    has_string_columns = any(dtype == "string" for _, dtype in df.dtypes)
    return read_csv(folder.spark, folder.path, df.schema, multiline=has_string_columns)


@dataclass(frozen=True)
class LoadResult:
    """The result of ``CsvLoader.load``."""

    rows: DataFrame
    null_counts: dict[str, int]
    from_cache: bool


@dataclass(frozen=True)
class CsvLoader:
    """Load labelled rows from CSV files, check them, and cache the result.

    Unless ``validate`` is off, loading counts the nulls, narrows the integers, and fails if no row
    has a target or if a row breaks one of the ``rules``, which are named SQL predicates.
    ``verbatim`` reads as ``read_csv_verbatim`` does.

    A cache entry is named after the input files and the loader's settings, and counts only once
    it is complete. A stale or half-written entry is therefore passed over and built anew.
    Subclasses may override ``read`` and ``clean``.
    """

    path: str
    target: str
    features: Sequence[str] | None = None
    cache_dir: str | None = None
    validate: bool = True
    rules: Mapping[str, str] | None = None
    keep_unlabelled: bool = False
    verbatim: bool = False

    @property
    def _has_target(self) -> str:
        return f"string({quoted(self.target)}) != ''"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw rows with inferred types."""
        return (read_csv_verbatim if self.verbatim else read_csv)(spark, self.path)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Keep the features and the target, and unless told otherwise only labelled rows."""
        if self.features is not None:
            raw_df = raw_df.selectExpr(*map(quoted, [*self.features, self.target]))
        return raw_df if self.keep_unlabelled else raw_df.filter(self._has_target)

    def load(self, spark: SparkSession) -> LoadResult:
        """Load from the cache, or parse, validate and cache the files on a cache miss."""
        if self.cache_dir is None:
            return self._checked(self.clean(self.read(spark)))
        cache = Folder(spark, self.cache_dir)
        fingerprint = self._fingerprint(spark)
        for name in cache.finished_tables(fingerprint):
            if (cache / name).has("_nulls.json"):
                df = spark.read.parquet((cache / name).path)
                return LoadResult(
                    df, (cache / name).read_json("_nulls.json"), from_cache=True
                )
        entry = OwnedFolder(cache, fingerprint)
        with cached(self.clean(self.read(spark))) as df:
            result = self._checked(df)
            result.rows.write.parquet(entry.path)
        entry.write_json("_nulls.json", result.null_counts)
        stored_df = spark.read.schema(result.rows.schema).parquet(entry.path)
        return LoadResult(stored_df, result.null_counts, from_cache=False)

    def _checked(self, df: DataFrame) -> LoadResult:
        if not self.validate:
            return LoadResult(df, {}, from_cache=False)
        profiles = profile_columns(df)
        if self.keep_unlabelled and df.filter(self._has_target).isEmpty():
            raise ValueError(f"no row of {self.path} has a {self.target}")
        if self.rules:
            rule_results = collect_bounded(
                check_rules(df, self.rules), len(self.rules), "rules"
            )
            if violations := rule_results["message"].drop_null().to_pylist():
                raise ValueError("; ".join(violations))
        null_counts = {profile.column_name: profile.null_count for profile in profiles}
        if any(null_counts.values()):
            logger.warning("%s has nulls: %s", self.path, null_counts)
        return LoadResult(narrow_integers(df, profiles), null_counts, from_cache=False)

    def _fingerprint(self, spark: SparkSession) -> str:
        """Hash the settings and each file's path, size and mtime without reading its contents."""
        files_df = spark.read.format("binaryFile").load(self.path)
        stats_df = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
        return hashlib.sha256(
            f"{self!r} {tuple(stats_df.first())}".encode()
        ).hexdigest()[:32]
