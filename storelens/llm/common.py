"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# White space as the operators define it: blank, tab, newline, vertical tab,
# form feed and carriage return. Other Unicode blanks are part of a word.
BLANKS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` (a file or a folder of files) in `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores in front until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
