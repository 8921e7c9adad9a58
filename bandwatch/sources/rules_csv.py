"""The alert rule file: CSV with a header line and quoted text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandwatch.settings import RULE_COLUMNS


def load_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load rules by header name, every column as text.

    No schema is given and none is inferred: an explicit schema would bind by
    position and silently swap reordered columns. Quoted cells may hold commas,
    quotes and surrounding spaces, which are kept; an empty cell loads as null.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    missing = [c for c in RULE_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"rule file lacks columns {missing}")
    return df.select(*RULE_COLUMNS)


def preview_rules(rules: DataFrame) -> None:
    """Print the whole loaded rule table once, untruncated, as an operator would check it.

    Rule files are short hand-written configuration, so printing every row on
    the driver is the point of the preview.
    """
    rules.show(max(rules.count(), 1), truncate=False)
