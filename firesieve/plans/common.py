"""Shared inputs of the jobs: the parsed log table and the detector input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firesieve.operators import parse
from firesieve.session import scratch_path, use_utc
from firesieve.sources.tables import read_table


def fw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "fw_lines")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has cores.

    A stored log with few large row groups is read by few tasks, and parsing is
    the costliest per-row step, so such an input is dealt round-robin over all
    cores first.  Inputs that already have enough partitions (any large log)
    are left as they are, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log table (plus ``fw_device`` and ``devname``) parsed by name."""
    return parse.parse_logs(spread(fw_lines(spark, data_dir)))


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector input: lines parsed without error and free of lower-case icmp."""
    return parse.kept_lines(logs(spark, data_dir))


DETECTOR_COLUMNS = ("ts", "seq", "src", "dst", "dst_port", "proto", "service", "status")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an input that several branches of one job read.

    The rows are written once as a Parquet table in a fresh folder below the
    shared folder named by ``spark.checkpoint.dir`` and read back.  Unlike an
    RDD checkpoint, which runs a second job over its input, the rows are
    computed once; each branch reads only the columns it needs, the planner
    sees the table's real size, and a lost executor does not force the parse
    to be recomputed.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def detector_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept lines narrowed to the detectors' columns and materialised once."""
    return materialize(kept(spark, data_dir).select(*DETECTOR_COLUMNS))
