"""Column expressions and staging shared by the corpus operators."""

from __future__ import annotations

import gc
import string
import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import shared_dir

#: The folders that ``stage`` wrote in this run, by the tables that read them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

#: The white space that the operators ignore: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as they are.

    ``lower`` is much faster than ``translate`` and does the same to pure ASCII text.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_key(text: str) -> Column:
    """A key that tells apart rows which share an id but not a text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` loops over an array.

    The optimizer may move a computed column into the loop that reads it, and then repeats the
    computation for every element.
    """
    return F.transform(F.array(value), use)[0]


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: after the loss of an executor, later steps read the files again
    and do not repeat the work before them. Each call writes a new folder.
    """
    path = f"{shared_dir(df.sparkSession)}/tablekit/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[staged] = path
    return staged


def discard(*staged: DataFrame) -> None:
    """Delete what ``stage`` wrote for these tables, once no later step reads them."""
    for table in staged:
        spark = table.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps before a large one starts.

    It does so once their plans are collected as garbage, which can take long on an idle driver.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
