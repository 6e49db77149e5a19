"""CSV hand-off files: customer profiles, the retention matrix and association rules.

Writers keep text exactly (no white-space trimming, quotes where needed, NULL as
an empty field and empty text as ""), and every file carries its header line.
Readers apply an explicit schema, never inference. Files that belong together are
written to a run's own folder, which one small file then names as the run in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}

# Read-side stand-in for a quoted empty field, so "" stays text while an empty
# unquoted field reads as NULL.
EMPTY_TEXT_MARK = "\u0000empty\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": EMPTY_TEXT_MARK,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV files with a header under `path`, replacing earlier content."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by `write_csv` with an explicit schema."""
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_TEXT_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in `folder`; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


CURRENT = "current-run"


def publish(spark: SparkSession, folder: str, run: str) -> None:
    """Name `run`, a folder below `folder`, as the one in force.

    The name is written to a new file that then replaces the old one in a single rename,
    so readers see the previous run or this one, never a mixture.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    new, current = (hadoop.Path(folder, name) for name in (f".{CURRENT}-{run}", CURRENT))
    files = hadoop.FileContext.getFileContext(new.getFileSystem(conf := spark.sparkContext._jsc.hadoopConfiguration()).getUri(), conf)
    out = new.getFileSystem(conf).create(new, True)
    out.write(bytearray(run.encode()))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files.rename(new, current, options)


def current_run(spark: SparkSession, folder: str) -> str:
    """The folder of the run in force below `folder`."""
    return f"{folder}/{spark.read.text(f'{folder}/{CURRENT}').first()[0]}"


def export_profiles(profiles: DataFrame, path: str) -> DataFrame:
    """Write the customer profiles and read them back with the profile types."""
    write_csv(profiles, path)
    return read_csv(profiles.sparkSession, path, profiles.schema)


RETENTION_COLUMNS = [str(i) for i in range(13)]


def export_retention(matrix: DataFrame, path: str) -> DataFrame:
    """Write the retention matrix with cohort_month as yyyy-MM text and read it back."""
    offsets = [c for c in matrix.columns if c != "cohort_month"]
    out = matrix.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"),
        *[F.col(c) for c in offsets],
    )
    write_csv(out, path)
    schema = T.StructType(
        [T.StructField("cohort_month", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in offsets]
    )
    return read_csv(matrix.sparkSession, path, schema)


RULE_MEASURES = [
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "representativity",
    "leverage",
    "conviction",
    "zhangs_metric",
    "jaccard",
    "certainty",
    "kulczynski",
]


def export_rules(rules: DataFrame, path: str) -> DataFrame:
    """Write the rules with both item lists joined by ', ' (header only when there are
    none) and read them back."""
    out = rules.select(
        F.array_join("antecedents", ", ").alias("antecedents"),
        F.array_join("consequents", ", ").alias("consequents"),
        *RULE_MEASURES,
    )
    write_csv(out, path)
    schema = T.StructType(
        [T.StructField("antecedents", T.StringType()), T.StructField("consequents", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in RULE_MEASURES]
    )
    return read_csv(rules.sparkSession, path, schema)
